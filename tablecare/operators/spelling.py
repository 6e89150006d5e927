"""Near spellings: suggestions, suggestion chains and clusters of one-edit variants.

Candidate pairs come from a join on keys, never from pairing all strings in a block, and
each candidate is then confirmed with `levenshtein`. For one edit, every string is keyed by
itself and by each string obtained by deleting one character; two strings one edit apart
always share a key. For more edits, the shorter string is cut into one part more than there
may be edits. One part then stays whole and stands in the other string, shifted by no more
places than there are edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.text import col_of, fold
from tablecare.sources.tables import work_dir


def deletion_keys(c: str | Column) -> Column:
    """The string itself and every string obtained by deleting one of its characters."""
    s = col_of(c)
    n = F.length(s)
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    deleted = F.transform(positions, lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n)))
    return F.array_distinct(F.concat(F.array(s), deleted))


def _part_key(s: Column, length: Column, part: Column, shift: Column, parts: int) -> Column:
    """Key of the piece of `s` where a string of `length` has its part of that number, moved by `shift`; NULL past the ends."""
    start = F.floor(part * length / parts)
    size = F.floor((part + 1) * length / parts) - start
    begin = start + shift
    key = F.concat_ws("|", length, part, F.substring(s, (begin + 1).cast("int"), size.cast("int")))
    return F.when((begin >= 0) & (begin + size <= F.length(s)), key)


def own_parts(c: str | Column, max_edits: int) -> Column:
    """Keys of a string's parts, one more than `max_edits`."""
    s = col_of(c)
    return F.transform(F.sequence(F.lit(0), F.lit(max_edits)), lambda i: _part_key(s, F.length(s), i, F.lit(0), max_edits + 1))


def possible_parts(c: str | Column, max_edits: int) -> Column:
    """Keys of all parts that equally long or shorter strings within `max_edits` edits may share with this one."""
    s, k = col_of(c), max_edits
    shifts = lambda length, i: F.transform(F.sequence(F.lit(-k), F.lit(k)), lambda d: _part_key(s, length, i, d, k + 1))
    numbers = lambda length: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(k)), lambda i: shifts(length, i)))
    lengths = F.sequence(F.greatest(F.length(s) - k, F.lit(0)), F.length(s))
    return F.array_distinct(F.array_compact(F.flatten(F.transform(lengths, numbers))))


def near_pairs(items: DataFrame, text: str, max_edits: int = 1) -> DataFrame:
    """Ordered pairs (a_*, b_*) of distinct rows whose `text` is within `max_edits` edits.

    `items` must hold one row per distinct `text`. Output columns are the item
    columns prefixed with 'a_' and 'b_', plus `distance`.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be 1 or more")
    left, right = (deletion_keys(text),) * 2 if max_edits == 1 else (own_parts(text, max_edits), possible_parts(text, max_edits))
    a = items.select(*[F.col(c).alias(f"a_{c}") for c in items.columns], F.explode(left).alias("_dk"))
    b = items.select(*[F.col(c).alias(f"b_{c}") for c in items.columns], F.explode(right).alias("_dk"))
    found = a.join(b, "_dk")
    if max_edits > 1:
        turned = {f"{x}_{c}": F.col(f"{y}_{c}") for x, y in ("ab", "ba") for c in items.columns}
        found = found.unionByName(found.select(*[c.alias(name) for name, c in turned.items()], "_dk"))
    pairs = (
        found
        .filter(F.col(f"a_{text}") != F.col(f"b_{text}"))
        .drop("_dk")
        .dropDuplicates([f"a_{text}", f"b_{text}"])
    )
    distance = F.levenshtein(F.col(f"a_{text}"), F.col(f"b_{text}"), max_edits)
    return pairs.withColumn("distance", distance).filter((F.col("distance") >= 0) & (F.col("distance") <= max_edits))


def spelling_groups(df: DataFrame, col: str) -> DataFrame:
    """Non-null values grouped ignoring case and accents: (name, n_rows), name the smallest spelling."""
    spellings = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        spellings.groupBy(fold("name").alias("_key"))
        .agg(F.min("name").alias("name"), F.sum("n_rows").alias("n_rows"))
        .drop("_key")
    )


def last_word(c: Column) -> Column:
    return F.element_at(F.split(F.trim(c), " "), -1)


def suggest_spellings(df: DataFrame, col: str, block=last_word, max_edits: int = 1) -> DataFrame:
    """For each spelling group, a strictly more frequent group at most `max_edits` edits away.

    Groups are compared by their lower-cased shown spellings, and only when `block`
    (a function of the lower-cased spelling, by default its last word) agrees; pass
    block=None to compare all groups. The most frequent candidate wins; ties go to
    the smallest spelling. Columns: name, n_rows, suggestion, suggestion_rows.
    """
    groups = spelling_groups(df, col).withColumn("lower", F.lower("name"))
    pairs = near_pairs(groups.select("lower", "name", "n_rows"), "lower", max_edits)
    same_block = F.lit(True) if block is None else block(F.col("a_lower")) == block(F.col("b_lower"))
    best = (
        pairs.filter((F.col("distance") >= 1) & same_block)
        .filter(F.col("b_n_rows") > F.col("a_n_rows"))
        .groupBy("a_name", "a_n_rows")
        .agg(F.min(F.struct((-F.col("b_n_rows")).alias("neg_rows"), F.col("b_name").alias("name"))).alias("_best"))
    )
    return best.select(
        F.col("a_name").alias("name"),
        F.col("a_n_rows").alias("n_rows"),
        F.col("_best.name").alias("suggestion"),
        (-F.col("_best.neg_rows")).alias("suggestion_rows"),
    )


def resolve_chains(suggestions: DataFrame, name: str = "name", target: str = "suggestion") -> DataFrame:
    """Follow each name's suggestion chain to its end: (name, final, steps).

    Pointer jumping: every round replaces each link by the link of its target, so a
    chain of length L resolves in about log2(L) rounds. Each round is checkpointed.
    """
    work_dir(suggestions.sparkSession)
    links = suggestions.select(F.col(name).alias("name"), F.col(target).alias("final"), F.lit(1).alias("steps"))
    links = links.checkpoint(eager=True)
    while True:
        nxt = links.select(F.col("name").alias("_n"), F.col("final").alias("_f"), F.col("steps").alias("_s"))
        joined = links.join(nxt, links["final"] == nxt["_n"], "left")
        if joined.filter(F.col("_n").isNotNull()).limit(1).count() == 0:
            return links.select("name", "final", F.col("steps").cast("int").alias("steps"))
        links = joined.select(
            "name",
            F.coalesce("_f", "final").alias("final"),
            (F.col("steps") + F.coalesce("_s", F.lit(0))).alias("steps"),
        ).checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    `nodes` has a column `node`; `edges` has `src` and `dst` (both directions are
    used). Min-label propagation with shortcutting, checkpointed every round, until
    no label changes. Returns (node, component).
    """
    work_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["dst"] == labels["node"]).select(F.col("src").alias("node"), "label")
        merged = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = merged.select(F.col("node").alias("_l"), F.col("label").alias("_ll"))
        shortcut = merged.join(hop, merged["label"] == hop["_l"], "left").select(
            "node", F.least("label", F.coalesce("_ll", "label")).alias("label")
        )
        new = shortcut.checkpoint(eager=True)
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), "node")
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
