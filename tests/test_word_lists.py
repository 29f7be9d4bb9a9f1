"""Pin the keyword and state lists to literal values, because the SQL checks import them from the library."""

from lintel.functions.places import COVERED_STATES, STATE_NAMES
from lintel.functions.signals import FLAG_KEYWORDS, SCORE_KEYWORDS

# Expected keywords for each score and flag.
KEYWORDS = {
    "luxury_score": "luxury, penthouse, marble, concierge, doorman, white-glove, white glove, high-end, high end, "
    "designer, prestigious, exclusive, custom-built, custom built",
    "amenities_score": "pool, gym, garage, parking, rooftop, terrace, balcony, spa, fireplace, elevator, garden",
    "renovation_flag": "renovated, updated, remodeled, modern, new kitchen, upgraded",
    "view_flag": "waterfront, ocean view, skyline, river view, lake view, city view",
    "condition_flag": "move-in ready, move in ready, pristine, mint condition, turnkey",
}

# Postal codes and names of the states and the federal district.
STATES = (
    "AL Alabama, AK Alaska, AZ Arizona, AR Arkansas, CA California, CO Colorado, CT Connecticut, DE Delaware, "
    "DC District of Columbia, FL Florida, GA Georgia, HI Hawaii, ID Idaho, IL Illinois, IN Indiana, IA Iowa, "
    "KS Kansas, KY Kentucky, LA Louisiana, ME Maine, MD Maryland, MA Massachusetts, MI Michigan, MN Minnesota, "
    "MS Mississippi, MO Missouri, MT Montana, NE Nebraska, NV Nevada, NH New Hampshire, NJ New Jersey, "
    "NM New Mexico, NY New York, NC North Carolina, ND North Dakota, OH Ohio, OK Oklahoma, OR Oregon, "
    "PA Pennsylvania, RI Rhode Island, SC South Carolina, SD South Dakota, TN Tennessee, TX Texas, UT Utah, "
    "VT Vermont, VA Virginia, WA Washington, WV West Virginia, WI Wisconsin, WY Wyoming"
)


def test_keywords():
    assert {
        name: ", ".join(keywords)
        for name, keywords in (SCORE_KEYWORDS | FLAG_KEYWORDS).items()
    } == KEYWORDS


def test_states():
    assert STATE_NAMES == dict(entry.split(" ", 1) for entry in STATES.split(", "))
    assert " ".join(COVERED_STATES) == "AZ CA CO DC FL HI KY MD MN NC NY OH OR PA SC VA"
