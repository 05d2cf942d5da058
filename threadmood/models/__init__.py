"""Fitted components of a sentiment model: vocabulary and classifiers."""
