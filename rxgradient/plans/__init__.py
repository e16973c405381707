"""Jobs: functions of a session and a folder of input tables that return a DataFrame.

A job that stores tables takes a ``store_dir``; without one it writes to a new folder in the
shared scratch space. The ``sql`` folder restates each job's result in plain DuckDB SQL.
"""
