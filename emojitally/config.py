"""Reaction settings shared by every operator.

A forum decides which emoji exist, which one *is* a like (the main reaction),
and which reactions must not create a like. Every operator takes one frozen
``ReactionSettings`` so that a job run is reproducible: nothing reads a clock
or a global setting.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

# The main reaction and the enabled reactions a fresh site starts with.
DEFAULT_MAIN_REACTION = "heart"
DEFAULT_ENABLED_REACTIONS = ("+1", "laughing", "open_mouth", "clap", "confetti_ball", "hugs")
# Reactions that never count as a like by default.
DEFAULT_EXCLUDED_FROM_LIKE = ("-1",)

LIKE_ACTION_TYPE = 2
REACTION_NOTIFICATION_TYPE = 25


@dataclass(frozen=True)
class ReactionSettings:
    """Site settings that change what a reaction means.

    main_reaction      M: the reaction stored as a plain like (hyphens are stripped).
    enabled_reactions  E: the reactions offered besides M, in display order.
    excluded_from_like X: reactions that never create a like.
    deleted_emoji      D: emoji removed from the catalogue; their rows are hidden.
    undo_window        how long a member may change or withdraw a choice.
    page_size          rows per feed page.
    max_reactors       members listed per emoji on a post.
    as_of              the moment used instead of "now" by time-dependent rules.
    main_over_reaction what clicking M does while holding an emoji that carries a
                       like: "clear" withdraws both (the stored behaviour), "switch"
                       keeps a plain like (what the member sees in the browser).
    reject_own_posts   reject clicks on one's own post (off: only the browser blocks them).
    """

    main_reaction: str = DEFAULT_MAIN_REACTION
    enabled_reactions: tuple[str, ...] = DEFAULT_ENABLED_REACTIONS
    excluded_from_like: tuple[str, ...] = DEFAULT_EXCLUDED_FROM_LIKE
    deleted_emoji: tuple[str, ...] = ()
    undo_window: timedelta = timedelta(minutes=10)
    page_size: int = 20
    max_reactors: int = 27
    as_of: datetime | None = None
    main_over_reaction: str = "clear"
    reject_own_posts: bool = False

    def __post_init__(self):
        if self.main_over_reaction not in ("clear", "switch"):
            raise ValueError("main_over_reaction must be 'clear' or 'switch'")
        if self.main in self.excluded_from_like:
            raise ValueError("the main reaction cannot be excluded from liking")

    @property
    def main(self) -> str:
        return self.main_reaction.replace("-", "")

    @property
    def valid(self) -> tuple[str, ...]:
        """V: the enabled reactions plus the main reaction."""
        out = list(self.enabled_reactions)
        if self.main not in out:
            out.append(self.main)
        return tuple(out)

    @property
    def counting(self) -> tuple[str, ...]:
        """C: valid reactions that create a like, other than the main reaction."""
        return tuple(v for v in self.valid if v not in self.excluded_from_like and v != self.main)

    def with_(self, **kwargs) -> "ReactionSettings":
        return replace(self, **kwargs)

    def as_of_or(self, default: datetime) -> datetime:
        return self.as_of if self.as_of is not None else default


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


DEFAULT_SETTINGS = ReactionSettings()
