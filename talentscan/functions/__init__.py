"""Column expressions shared by the operators."""

from talentscan.functions.parsing import lenient_date, lenient_int, lenient_number
from talentscan.functions.scoring import age_at, per_90, weighted_score

__all__ = ["age_at", "lenient_date", "lenient_int", "lenient_number", "per_90", "weighted_score"]
