"""US state lookups and the list of states covered by market statistics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.literals import collection_literal

# Postal code to name mapping for the 50 states and the District of Columbia.
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# States for which market statistics are maintained.
COVERED_STATES = (
    "AZ",
    "CA",
    "CO",
    "DC",
    "FL",
    "HI",
    "KY",
    "MD",
    "MN",
    "NC",
    "NY",
    "OH",
    "OR",
    "PA",
    "SC",
    "VA",
)


def _build_state_code_map(covered_states: Sequence[str]) -> dict[str, str]:
    return {
        alias: code for code in covered_states for alias in (code, STATE_NAMES[code])
    }


def is_covered_state(
    state: Column, covered_states: Sequence[str] = COVERED_STATES
) -> Column:
    """Check for an exact match with a covered state's code or name. Supports predicate pushdown to the file scan."""
    return state.isin(*_build_state_code_map(covered_states))


def state_code(state: Column, covered_states: Sequence[str] = COVERED_STATES) -> Column:
    """Return the postal code of a covered state, or null for any other value."""
    return F.try_element_at(
        collection_literal(
            _build_state_code_map(covered_states), "map<string, string>"
        ),
        state,
    )


def is_recognized_state(
    state: Column, covered_states: Sequence[str] = COVERED_STATES
) -> Column:
    """Check for an exact match with any state's name or a covered state's code. Returns false for null."""
    return F.coalesce(state.isin(*STATE_NAMES.values(), *covered_states), F.lit(False))
