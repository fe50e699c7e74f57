"""Machine learning models trained on trips and stop visits."""
