"""Readers for raw downloads, and storage for the tables and exports that jobs write."""
