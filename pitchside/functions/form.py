"""Result and form expressions.

A form string lists a team's previous results newest first, one letter each (W, D, L), up to five.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weight of each position in the form code: the number of strings of length 1..5 that share a prefix ending at that
# position (121, 40, 13, 4, 1).
FORM_MAX_LENGTH = 5
FORM_WEIGHTS = [sum(3**k for k in range(FORM_MAX_LENGTH - i)) for i in range(FORM_MAX_LENGTH)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def result_from_goals(home_goals, away_goals) -> Column:
    h, a = _col(home_goals), _col(away_goals)
    return F.when(h > a, "H").when(h == a, "D").otherwise("A")


def outcome_points(outcome) -> Column:
    o = _col(outcome)
    return F.when(o == "W", 3).when(o == "D", 1).when(o == "L", 0)


def last_result_code(outcome) -> Column:
    """The previous result as a model input: 0 for a loss, 1 for a draw, 3 for a win."""
    o = _col(outcome)
    return F.when(o == "W", 3).when(o == "D", 1).when(o == "L", 0)


def form_code(form) -> Column:
    """0-based alphabetical rank of a 1..5 letter D/L/W string among all 363 such strings; NULL otherwise.

    The rank of a string is the number of strings before it: at each position a letter skips the strings
    under the smaller letters (digit x weight) plus the shorter prefix itself (1).
    """
    s = _col(form)
    total = F.lit(-1)
    for i, weight in enumerate(FORM_WEIGHTS):
        ch = F.substring(s, i + 1, 1)
        digit = F.when(ch == "D", 0).when(ch == "L", 1).when(ch == "W", 2)
        total = total + F.when(F.length(s) > i, digit * weight + 1).otherwise(0)
    return F.when(s.rlike("^[DLW]{1,5}$"), total.cast("int"))
