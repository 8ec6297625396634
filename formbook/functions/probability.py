"""Column expressions that convert model scores to probabilities, picks and per-game losses."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, least, lit, log, rint, when

# Clip probabilities this far from 0 and 1 so log loss stays finite for a fully confident wrong prediction.
EPSILON = 2.0**-52


def logistic(score: Column) -> Column:
    """Convert a log-odds ``score`` to a probability."""
    return 1 / (1 + exp(-score))


def clip_probability(probability: Column) -> Column:
    """Clip a probability to ``[EPSILON, 1 - EPSILON]``."""
    return least(greatest(probability, lit(EPSILON)), lit(1 - EPSILON))


def is_home_pick(p_home: Column) -> Column:
    """Return whether the home team is the predicted winner. A probability of exactly 0.5 counts as a home pick."""
    return p_home >= 0.5


def is_correct(p_home: Column, home_win: Column) -> Column:
    """Return whether the pick matches the 0/1 label."""
    return is_home_pick(p_home) == (home_win == 1)


def log_loss(p_home: Column, home_win: Column) -> Column:
    """Return the negative natural log of the probability assigned to the actual outcome."""
    return -log(clip_probability(when(home_win == 1, p_home).otherwise(1 - p_home)))


def percentage(probability: Column) -> Column:
    """Convert a probability to a percentage with one decimal place, rounding half to even."""
    return rint(probability * 100 * 10) / 10
