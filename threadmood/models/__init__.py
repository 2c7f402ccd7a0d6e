"""Pluggable text models that map comment text to one logit per label."""
