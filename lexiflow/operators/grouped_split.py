"""A train/test split that keeps copies of a text on one side and still gives each class its share.

Rows with the same text form a group, which trains or tests as a whole.  Groups that hold the same
number of rows of each class are interchangeable, so only a table of these kinds (one row for each) is needed to decide how
many groups of a kind train; which ones is decided by a seeded hash.  Groups with several classes are
dealt first, groups of one class make up what is missing, the smallest last: where texts that occur once abound, the
quotas are met exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.features import lookup_join
from lexiflow.operators.ranking import hex_prefix_bucket, row_positions
from lexiflow.operators.split import class_quotas
from lexiflow.session import materialize


def training_groups(kinds: dict[tuple[tuple[object, int], ...], int], quotas: dict[object, int]) -> dict[tuple, int]:
    """How many groups of each kind train.

    ``kinds`` maps what a group holds, (class, rows) pairs in order of class, to the number of such groups;
    ``quotas`` gives the training rows wanted of each class.
    """
    rows = sum(n * groups for kind, groups in kinds.items() for _, n in kind)
    rate = sum(quotas.values()) / max(1, rows)
    left, training, error = dict(quotas), {}, 0.0
    # In order of class share, an error that stays small in all rows stays small in each class.
    for kind in sorted((k for k in kinds if len(k) > 1), key=lambda k: (k[0][1] / sum(n for _, n in k), k)):
        size, groups = sum(n for _, n in kind), kinds[kind]
        low = int(rate * groups)
        training[kind] = min((low, min(low + 1, groups)), key=lambda k: abs(error + (k - rate * groups) * size))
        error += (training[kind] - rate * groups) * size
        for label, n in kind:
            left[label] -= n * training[kind]
    for label in quotas:
        pure = sorted((k for k in kinds if len(k) == 1 and k[0][0] == label), key=lambda k: -k[0][1])
        open_rows = sum(k[0][1] * kinds[k] for k in pure)
        for kind in pure:
            size, groups = kind[0][1], kinds[kind]
            training[kind] = max(0, min(groups, round(left[label] * groups / open_rows)))
            left[label] -= size * training[kind]
            open_rows -= size * groups
    return training


def grouped_split(df: DataFrame, group: str, label: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test') so that rows with the same ``group`` (a string, not null) are on one side.

    Each class gets its quota of a plain stratified split, give or take the size of the largest group.  The
    result depends on the rows only, not on their order or partitioning.
    """
    quotas = {r[label]: r["quota"] for r in class_quotas(df, label, test_fraction).collect()}
    cells = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("n"))
    groups = materialize(cells.groupBy(group).agg(F.array_sort(F.collect_list(F.struct(F.col(label).alias("label"), "n"))).alias("kind")), "groups")
    kinds = {tuple((c["label"], c["n"]) for c in r["kind"]): r["count"] for r in groups.groupBy("kind").count().collect()}
    training = training_groups(kinds, quotas)
    kind_type = groups.schema["kind"].dataType.simpleString()
    chosen = df.sparkSession.createDataFrame([([*map(tuple, kind)], k) for kind, k in training.items()], f"kind {kind_type}, training long")
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(group)))
    placed = row_positions(groups.withColumn("order", order), [F.col("order"), F.col(group)], hex_prefix_bucket(F.col("order")),
                           partition_by=["kind"], name="place")
    sides = materialize(placed.join(chosen, "kind").select(
        group, F.when(F.col("place") < F.col("training"), "train").otherwise("test").alias("split")), "group-sides")
    return lookup_join(df, sides, group)
