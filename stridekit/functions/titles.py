"""Rules that read a run's title: race tags, run types and event types.

All matching is case-sensitive, follows Python's ``re`` conventions (Unicode character
classes, only a line feed ends a line) and runs as JVM regular expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridekit.functions.calendar import hms_to_seconds

# A race tag is "(TIME - PLACE)": TIME is an optional digit, an optional colon, two digits,
# a colon and two digits; PLACE is digits followed by at least one more word character.
# One whitespace character stands on each side of the hyphen.
RACE_TAG = r"\(\d?:?\d{2}:\d{2}\s-\s\d+\w+\)"

# The tag that counts is the last one on the first line that holds a tag. The pattern is
# anchored at line starts (multiline mode) and then runs greedily to the last tag of that
# line, so long notes are scanned once per line rather than once per character.
_FIRST_LINE_LAST_TAG = r"(?Udm)^.*(" + RACE_TAG + r")"
_TAG_PARTS = r"(?U)^\((\d?:?\d{2}:\d{2})\s-\s(\d+)\w+\)$"


def race_tag(title: Column) -> Column:
    """The race tag that counts in a title, or an empty string."""
    return F.regexp_extract(title, _FIRST_LINE_LAST_TAG, 1)


def tag_time_text(tag: Column) -> Column:
    return F.regexp_extract(tag, _TAG_PARTS, 1)


def tag_place(tag: Column) -> Column:
    """Finishing place from a tag; the leading digits that leave at least one word
    character ('3rd' -> 3, '12' -> 1). Null without a tag."""
    return F.regexp_extract(tag, _TAG_PARTS, 2).try_cast("bigint")


def position_from_title(title: Column) -> Column:
    """Finishing place from the title's race tag, else 0."""
    return F.coalesce(tag_place(race_tag(title)), F.lit(0).cast("bigint"))


def chip_time_from_title(title: Column, elapsed: Column) -> Column:
    """Official time in seconds from the title's race tag, else the elapsed time."""
    return F.coalesce(hms_to_seconds(tag_time_text(race_tag(title))), elapsed,
                      F.lit(0).cast("bigint"))


@dataclass(frozen=True)
class RunTypeRules:
    """Run-type rules, tried in order: keywords first, then distance in km."""

    # Title keywords: interval sessions, then warm-ups, then warm-downs.
    interval_words: tuple[str, ...] = ("Intervals", "Yasso", "Track")
    warmup_words: tuple[str, ...] = ("WU", "test")
    warmdown_words: tuple[str, ...] = ("WD",)
    # Distance edges in km: below 8 is a short run, below 16 a mid run, else a long run.
    short_below_km: float = 8.0
    mid_below_km: float = 16.0
    labels: dict[str, str] = field(default_factory=lambda: {
        "interval": "I", "warmup": "WU", "warmdown": "WD",
        "short": "S", "mid": "M", "long": "L",
    })


DEFAULT_RUN_TYPE_RULES = RunTypeRules()


def _contains_any(title: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for word in words:
        cond = cond | title.contains(word)
    return cond


def run_type_from_title(title: Column, distance_km: Column,
                        rules: RunTypeRules = DEFAULT_RUN_TYPE_RULES) -> Column:
    """Run type: the first keyword group found in the title wins, else the distance band."""
    lab = rules.labels
    km = F.coalesce(distance_km, F.lit(0.0))
    return (F.when(_contains_any(title, rules.interval_words), lab["interval"])
            .when(_contains_any(title, rules.warmup_words), lab["warmup"])
            .when(_contains_any(title, rules.warmdown_words), lab["warmdown"])
            .when(km < rules.short_below_km, lab["short"])
            .when(km < rules.mid_below_km, lab["mid"])
            .otherwise(lab["long"]))


# Event types: a parkrun (title mentions PR and the run is short), a race, or a workout.
PARKRUN_WORD = "PR"
EVENT_PARKRUN, EVENT_RACE, EVENT_WORKOUT = "PR", "R", "W"


def event_type_from(title: Column, run_type: Column, position: Column) -> Column:
    return (F.when(title.contains(PARKRUN_WORD) & (run_type == "S"), EVENT_PARKRUN)
            .when(position > 0, EVENT_RACE)
            .otherwise(EVENT_WORKOUT))
