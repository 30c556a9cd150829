"""Speed regimes and velocity components."""

from wakeline.functions.formulas import Formulas, double_literal

# A vessel is working above this speed, in knots, and idle at or below it.
WORKING_SPEED = 0.5

# Replaces a cosine of zero, so that due east and due west have a tangent of +/-1000.
ZERO_COSINE = 0.001


def speed_by_regime(speed: str, threshold: float = WORKING_SPEED) -> Formulas:
    """Return one formula per regime that gives ``speed`` within the regime and null otherwise."""
    return {
        "work": f"CASE WHEN {speed} > {double_literal(threshold)} THEN {speed} END",
        "notwork": f"CASE WHEN {speed} <= {double_literal(threshold)} THEN {speed} END",
    }


def velocity(speed: str, degrees: str, zero_within: float = 1e-12) -> Formulas:
    """Return formulas for the heading in radians, east and north velocity, and heading tangent.

    The cosine of a right angle is never exactly zero in floating point, so the tangent uses
    ``ZERO_COSINE`` in place of any cosine within ``zero_within`` of zero.
    """
    radians = f"({degrees} / 180 * pi())"
    sine = f"sin({radians})"
    cosine = f"cos({radians})"
    divisor = f"if(abs({cosine}) <= {double_literal(zero_within)}, {double_literal(ZERO_COSINE)}, {cosine})"
    return {
        "d_rad": radians,
        "v_sin": f"{speed} * {sine}",
        "v_cos": f"{speed} * {cosine}",
        "d_tan": f"{sine} / {divisor}",
    }
