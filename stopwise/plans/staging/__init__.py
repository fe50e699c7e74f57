"""Daily staging datasets that all downstream queries depend on."""
