"""Weakly supervised toxicity detection: noisy labelling functions, a generative label model and a linear classifier."""
