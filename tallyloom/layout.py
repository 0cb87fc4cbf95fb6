"""Schema and constants for the developer survey and its CSV export."""

# Marker for an unanswered question, and delimiter for multi-select answers.
MISSING = "NA"
LIST_SEPARATOR = ";"

# Number of fields in a CSV record, and zero-based positions of the named fields.
FIELD_COUNT = 154
FIELD_NAMES = {
    1: "professional",
    3: "country",
    6: "education",
    7: "major",
    88: "languages",
    96: "ides",
    146: "parents_education",
    152: "salary",
}
FIELD_POSITIONS = {name: position for position, name in FIELD_NAMES.items()}

# Single-select and multi-select questions on the online form.
SINGLE_QUESTIONS = (
    "professional",
    "country",
    "education",
    "major",
    "parents_education",
)
LIST_QUESTIONS = ("languages", "wanted_languages", "ides")

# A line is a header if any of these values appears at the given position.
HEADER_TEXTS = {146: "HighestEducationParents", 152: "Salary"}

# Default cohort, country and majors used by the analyses.
PROFESSIONAL_DEVELOPER = "Professional developer"
UNITED_STATES = "United States"
COMPUTING_MAJORS = (
    "Computer science or software engineering",
    "Computer programming or Web development",
    "Computer engineering or electrical/electronics engineering",
    "Information technology, networking, or system administration",
)

# Statistics based on fewer answers than this are suppressed.
MIN_GROUP_SIZE = 10


def positions_of(*names: str) -> dict[int, str]:
    """Return the subset of ``FIELD_NAMES`` for the given names."""
    return {FIELD_POSITIONS[name]: name for name in names}
