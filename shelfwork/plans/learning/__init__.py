"""Jobs that fit a model and return predictions, most of them with held-out ground truth."""
