"""Detectors: the deployed forests, the trainable classifiers and the autoencoder."""
