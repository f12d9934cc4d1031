"""Distributed training and scoring.

Rows stay on the executors, and only model-sized data is transferred: the driver broadcasts weights
and trees, and collects aggregated gradients or selected splits.
"""
