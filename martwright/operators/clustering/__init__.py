"""Clustering for model selection: fits and scores dozens of models in a few shared passes over the data.

MLlib needs a separate series of passes for each model and initialisation, so a search over feature sets, cluster counts
and restarts would scan the data thousands of times. Here each task aggregates the sufficient statistics of all models.
"""
