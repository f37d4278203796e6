"""Per-row loss functions for predicted probabilities and binary (0/1) labels."""

from __future__ import annotations

from tabfold.functions.numeric import clip

PROBABILITY_RANGE = (0.000001, 0.999999)
LOG_EPSILON = 1e-12


def probability_losses(probability: str, label: str) -> dict[str, str]:
    """Return loss expressions by name. The caller must multiply ``weighted_bce`` by the row's class weight."""
    p = clip(probability, *PROBABILITY_RANGE)
    log_odds = f"ln({p} / (1 - {p}))"
    likelihood = f"IF({label} = 1, {p}, 1 - {p})"
    return {
        "mse": f"pow({p} - {label}, 2)",
        "mae": f"abs({p} - {label})",
        "hinge": f"IF({label} = 1, {log_odds}, greatest(0, 1 - {log_odds}))",
        "bce": f"-ln({likelihood})",
        "weighted_bce": f"-ln({likelihood} + {LOG_EPSILON})",
    }
