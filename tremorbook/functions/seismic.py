"""Validity checks for stored earthquake values.

Ingestion does not validate ranges and stores placeholders for missing keys, so all reports need
the same rules to distinguish real values from invalid or unknown ones.
"""

UNKNOWN_TEXT = "N/A"
MAGNITUDE_RANGE = (-2, 10)


def is_magnitude_in_range(mag: str = "mag") -> str:
    """Check whether a magnitude is within ``MAGNITUDE_RANGE``."""
    low, high = MAGNITUDE_RANGE
    return f"({mag} BETWEEN {low} AND {high})"


def is_valid_magnitude(mag: str = "mag") -> str:
    """Check that a magnitude is in range and not 0, the placeholder for 'unknown'."""
    return f"({is_magnitude_in_range(mag)} AND {mag} != 0)"


def valid_magnitude_or_null(mag: str = "mag") -> str:
    """Return the magnitude if it is valid, otherwise null."""
    return f"IF({is_valid_magnitude(mag)}, {mag}, NULL)"


def coalesce_unknown(text: str) -> str:
    """Replace null with the feed's ``UNKNOWN_TEXT`` placeholder."""
    return f"coalesce({text}, '{UNKNOWN_TEXT}')"


def is_known_text(text: str) -> str:
    """Check that a string is not null, empty or the placeholder."""
    return f"({coalesce_unknown(text)} NOT IN ('', '{UNKNOWN_TEXT}'))"
