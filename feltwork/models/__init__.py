"""Language models and object detectors that can be passed to the inference operators."""
