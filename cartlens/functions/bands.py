"""Label sets and banding expressions used across the reports.

Every band takes the first matching branch and the last branch catches everything else,
NULL included. Labels are French, as the business reports publish them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names for order_dow 0..5; every other value (6, 7, NULL, ...) is the last name.
DAY_NAMES = ("Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi")
DAY_NAME_OTHER = "Samedi"

# Time-of-day slots: (first hour, last hour, label); every other hour is the night slot.
TIME_SLOTS = ((6, 11, "Matin"), (12, 17, "Apres-midi"), (18, 21, "Soir"))
TIME_SLOT_OTHER = "Nuit"

# Customer bands by number of orders: (lowest, highest, label); anything else is the last label.
ORDER_COUNT_BANDS = ((1, 1, "1 commande"), (2, 5, "2-5 commandes"), (6, 10, "6-10 commandes"))
ORDER_COUNT_OTHER = "10+ commandes"

# Gap bands between consecutive orders: (upper bound in days, label); above the last bound is the
# last label.
GAP_BANDS = ((3, "0-3 jours"), (7, "4-7 jours"), (14, "8-14 jours"), (21, "15-21 jours"),
             (30, "22-30 jours"))
GAP_OTHER = "30+ jours"

# Pareto tiers of products ranked by orders: a rank r of n products is in the first tier whose
# condition a·r <= b·n holds, given as (a, b, label); the rest is the long tail.
PARETO_TIERS = ((10, 1, "Top 10% produits"), (10, 3, "Top 10-30% produits"),
                (2, 1, "Top 30-50% produits"))
PARETO_OTHER = "Longue traîne (50%+)"


def day_name(dow: Column | str = "order_dow") -> Column:
    c = F.col(dow) if isinstance(dow, str) else dow
    out = None
    for i, name in enumerate(DAY_NAMES):
        out = F.when(c == i, name) if out is None else out.when(c == i, name)
    return out.otherwise(DAY_NAME_OTHER)


def time_slot(hour: Column | str = "order_hour_of_day") -> Column:
    c = F.col(hour) if isinstance(hour, str) else hour
    out = None
    for lo, hi, label in TIME_SLOTS:
        cond = c.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(TIME_SLOT_OTHER)


def order_count_band(n: Column | str = "total_orders") -> Column:
    c = F.col(n) if isinstance(n, str) else n
    out = None
    for lo, hi, label in ORDER_COUNT_BANDS:
        cond = c.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(ORDER_COUNT_OTHER)


def gap_band(gap: Column | str = "days_since_prior_order") -> Column:
    c = F.col(gap) if isinstance(gap, str) else gap
    out = None
    for hi, label in GAP_BANDS:
        out = F.when(c <= hi, label) if out is None else out.when(c <= hi, label)
    return out.otherwise(GAP_OTHER)


def gap_band_order(gap: Column | str = "days_since_prior_order") -> Column:
    """Position of the gap band, shortest first, for sorting."""
    c = F.col(gap) if isinstance(gap, str) else gap
    out = None
    for i, (hi, _) in enumerate(GAP_BANDS):
        out = F.when(c <= hi, i) if out is None else out.when(c <= hi, i)
    return out.otherwise(len(GAP_BANDS))
