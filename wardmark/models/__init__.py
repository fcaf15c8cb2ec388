"""Prediction, clustering and boundary proposal models trained on service requests."""
