"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F

from policybook.plans.storage import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns of one orderable type; direction and repeats do
    not matter. Each step takes the least label among a node, its neighbours
    and its label's own label, so long chains shrink by doubling. Steps are
    written to the shared folder and end when no label changes. Read back, they
    have a known size, so Spark joins small ones without a shuffle. Nothing but
    whether a label changed reaches the driver.
    """
    folder = new_run_dir(links.sparkSession, "components")
    a, b = links.columns
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = write_table(one_way.union(one_way.select("other", "node")).distinct(), f"{folder}/links")
    labels = write_table(both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("component")), f"{folder}/step0")
    for step in count(1):
        of_other = labels.select(F.col("node").alias("other"), F.col("component").alias("label"))
        ahead = both.union(labels.select("node", F.col("component").alias("other")))
        least = ahead.join(of_other, "other").groupBy("node").agg(F.min("label").alias("label"))
        stepped = write_table(labels.join(least, "node").select(
            "node", F.least("component", "label").alias("component"), (F.col("label") < F.col("component")).alias("moved")),
            f"{folder}/step{step}")
        labels = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return labels
