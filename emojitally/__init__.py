"""Reaction and like analytics for forums, as Spark DataFrame jobs."""

from emojitally.config import DEFAULT_SETTINGS, ReactionSettings

__all__ = ["ReactionSettings", "DEFAULT_SETTINGS"]
