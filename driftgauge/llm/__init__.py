"""Operators that turn raw documents and web pages into training data for a language model."""

from driftgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)
