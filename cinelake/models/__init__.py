"""Machine learning models trained on the catalog and visitor interactions."""
