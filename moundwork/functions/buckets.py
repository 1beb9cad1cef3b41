"""Game situation labels ("buckets") and the rules that assign them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

Bounds = tuple[int | None, int | None]


@dataclass(frozen=True)
class BucketRule:
    """A rule that labels plate appearances within inclusive bounds. ``None`` matches anything.

    ``pa_orders`` bounds the batter's position among those the pitcher faced in the half-inning.
    ``slot`` is a zero-based index into the outing's 0-0 inning leadoffs.
    """

    label: str
    innings: Bounds = (None, None)
    pa_orders: Bounds = (None, None)
    slot: int | None = None

    def matches(self) -> Column:
        """Return true where ``inning``, ``pa_order`` and ``slot_seq`` satisfy the rule."""
        condition = lit(True) if self.slot is None else col("slot_seq") == self.slot
        for name, (lower, upper) in (
            ("inning", self.innings),
            ("pa_order", self.pa_orders),
        ):
            if lower is not None:
                condition &= col(name) >= lower
            if upper is not None:
                condition &= col(name) <= upper
        return condition


# The five situations that occur in a typical start.
MAIN_BUCKETS = (
    BucketRule("Batter_1", innings=(1, 1), pa_orders=(1, 1)),
    BucketRule("Batter_2", innings=(1, 1), pa_orders=(2, 2)),
    BucketRule("Batter_3", innings=(1, 1), pa_orders=(3, 3)),
    BucketRule("Inning_2_leadoff", innings=(2, 2), pa_orders=(1, 1)),
    BucketRule("Inning_3_leadoff", innings=(3, 3), pa_orders=(1, 1)),
)

# The sixth label marks the outing's second 0-0 inning leadoff, regardless of batter. An earlier
# rule nearly always matches first, so it appears only when that leadoff is after the third inning.
STANDARD_BUCKETS = (*MAIN_BUCKETS, BucketRule("Leadoff_2nd_PA", slot=1))


def first_matching_label(rules: Sequence[BucketRule]) -> Column:
    """Return the label of the first matching rule, or null if none match."""
    labels = [when(rule.matches(), rule.label) for rule in rules]
    return coalesce(*labels, lit(None).cast("string"))
