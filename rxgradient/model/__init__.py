"""Gradient-boosted tree model of prescribing rates: features, splits, training and explanation.

A model is a table of trees (:data:`rxgradient.schemas.MODEL_TREES`), and a prediction is the sum of
one leaf value per tree. Trained and imported models are stored, scored and explained the same way.
"""
