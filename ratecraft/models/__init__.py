"""Fitted models: collections of tables that can be saved, loaded and used for scoring."""
