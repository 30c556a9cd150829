"""Bounding box and range midpoint features derived from a track's min, max and mean values."""

from itertools import combinations

from wakeline.functions.formulas import Formulas, double_literal

# Replaces a divisor of exactly zero, so that a zero-width bounding box still has a slope.
ZERO_DIVISOR_FALLBACK = 0.001

BOUNDS = ("x_min", "x_max", "y_min", "y_max")

# The pairs of bounds whose differences and sums are features.
CORNER_PAIRS = (
    ("x_max", "x_min"),
    ("x_max", "y_max"),
    ("x_max", "y_min"),
    ("y_max", "y_min"),
    ("y_max", "x_max"),
    ("y_max", "x_min"),
)

# The corner differences used to build interaction features.
INTERACTING_PAIRS = (("y_max", "x_min"), ("x_max", "y_min"), ("x_max", "y_max"))


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for ``dividend / divisor``, using ``ZERO_DIVISOR_FALLBACK`` for a zero divisor."""
    return f"{dividend} / if({divisor} = 0, {double_literal(ZERO_DIVISOR_FALLBACK)}, {divisor})"


def corner_terms() -> Formulas:
    """Return formulas for the difference ``a_b`` and the sum ``a_b_`` of each pair of bounds."""
    terms = {}
    for first, second in CORNER_PAIRS:
        terms[f"{first}_{second}"] = f"{first} - {second}"
        terms[f"{first}_{second}_"] = f"{first} + {second}"
    return terms


def box_shape() -> Formulas:
    """Return formulas for the size, position and aspect ratio of the bounding box."""
    width = "(x_max - x_min)"
    height = "(y_max - y_min)"
    return {
        "x_y_length_sum": f"{width} + {height}",
        "diagonal_length": f"hypot({width}, {height})",
        "x_y_sum": " + ".join(BOUNDS),
        "slope": safe_divide(height, width),
        "area": f"{width} * {height}",
    }


def corner_interactions() -> Formulas:
    """Return formulas for halves, squares and pairwise interactions of cross-axis differences."""
    terms = {
        f"{first}_{second}": f"({first} - {second})"
        for first, second in INTERACTING_PAIRS
    }
    pairs = list(combinations(terms, 2))
    return {
        **{f"{name}_05": f"{term} / 2" for name, term in terms.items()},
        **{f"{name}_square": f"{term} * {term}" for name, term in terms.items()},
        **{f"{a}__{b}": f"{terms[a]} - {terms[b]}" for a, b in pairs},
        **{f"{a}_plus_{b}": f"{terms[a]} + {terms[b]}" for a, b in pairs},
        **{f"{a}_over_{b}": safe_divide(terms[a], terms[b]) for a, b in pairs},
        **{f"{a}_times_{b}": f"{terms[a]} * {terms[b]}" for a, b in pairs},
    }


def quarter_points(signal: str) -> Formulas:
    """Return the midpoints between a signal's mean and its min and max. These are not quantiles."""
    return {
        f"{signal}_0_25": f"({signal}_min + {signal}_mean) / 2",
        f"{signal}_0_75": f"({signal}_max + {signal}_mean) / 2",
    }


def eighth_points(signal: str) -> Formulas:
    """Return the midpoints between each quarter point and the adjacent min, mean or max."""
    lower, upper = quarter_points(signal).values()
    return {
        f"{signal}_0_12_5": f"({signal}_min + {lower}) / 2",
        f"{signal}_0_37_5": f"({signal}_mean + {lower}) / 2",
        f"{signal}_0_62_5": f"({signal}_mean + {upper}) / 2",
        f"{signal}_0_87_5": f"({signal}_max + {upper}) / 2",
    }
