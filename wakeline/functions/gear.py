"""Fixed label encoding for fishing gear classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gear names in label order: seine, gillnet, trawl.
GEAR_CLASSES = ("围网", "刺网", "拖网")
N_CLASSES = len(GEAR_CLASSES)


def gear_label(name: Column, classes: Sequence[str] = GEAR_CLASSES) -> Column:
    """Encode a gear name as its class label, or null if there is no exact match."""
    position = F.array_position(F.lit(list(classes)), name)
    return F.when(position > 0, position - 1).cast("int")


def gear_name(label: Column, classes: Sequence[str] = GEAR_CLASSES) -> Column:
    """Decode a class label to its gear name, or null if the label is out of range."""
    return F.get(F.lit(list(classes)), label)
