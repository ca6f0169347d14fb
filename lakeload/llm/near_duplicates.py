"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A banding table wants a key of several minhashes, and many tables want many
minhashes.  Here two collections of short keys are computed instead, and every
pair of one key from each is the key of one table: 2 x 12 short keys of two
minhashes serve 144 tables of four.

Tables only bring documents together in families.  Links are then found
exactly inside a family, without comparing all its pairs: every member is
described by its *difference* from one central member, the pivot: the one
nearest to the set of shingles that most members have.  Members close enough
to the pivot are linked through it, whatever their number.  The others are
tried with a few likely partners first, since a component needs few of its
links.  For members that are still apart, a partner that is linked to the pivot or nearer to it must share more
than a known part of its own difference, so looking up the partner's few rarest
differing shingles finds every pair; those candidates are confirmed on their
whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.components import connected_components
from lakeload.llm.words import constants, mix, spaced_words, text_slices
from lakeload.session import read_table, run_folder, shared_root

SHINGLE_WORDS = 5
#: Short keys in each of the two collections; there are KEYS**2 tables.  Of pairs
#: as alike as the threshold, all but one in 10,000 meet in some table.
KEYS = 12
KEY_HASHES = 2
#: Members of a family that are compared with one copy of its pivot.
FAMILY_SLICE = 2000
#: Least hashes by which a member far from its pivot finds its likely partners.
LIKELY_HASHES = 6


def shingle_sets(batch_text: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles.

    A text with fewer words than a shingle has one shingle of them all; one
    without words has none.
    """
    letters = spaced_words()
    places = constants(SHINGLE_WORDS, 11)
    for piece in text_slices(batch_text):
        words = piece.words(letters)
        padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
        n = len(words.hashes)
        rolled = mix(sum(padded[k : k + n] * places[k] for k in range(SHINGLE_WORDS))) if n else padded[:0]
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(rolled[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                yield mix(np.array([(words.hashes[start:end] * places[: end - start]).sum()], np.uint64))
            else:
                yield rolled[:0]


def short_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of both collections, each of ``KEY_HASHES`` minhashes and its own place."""
    n = 2 * KEYS * KEY_HASHES
    factors, least = constants(n, 23)[:, None], np.full(n, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        hashed = shingles[None, i : i + 4096] * factors
        least = np.minimum(least, (hashed ^ (hashed >> np.uint64(32))).min(axis=1))
    parts = least.reshape(2 * KEYS, KEY_HASHES) * constants(KEY_HASHES, 31)
    return mix(parts.sum(axis=1, dtype=np.uint64) + np.arange(2 * KEYS, dtype=np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, mixes, keys = [], [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64))
            mixes.append(mix(shingles ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64))
            keys.append(short_keys(shingles))
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"],
                pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(mixes, np.uint64).view(np.int64)),
                pa.FixedSizeListArray.from_arrays(
                    np.array(keys, np.uint64).reshape(-1).view(np.int64), 2 * KEYS
                ).cast(pa.list_(pa.int64())),
            ],
            ["id", "n", "set_a", "set_b", "keys"],
        )


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member's shingles that its pivot lacks and the reverse; a pivot comes before its members."""
    name, pivot = None, None
    for batch in batches:
        ids, pivots = batch["id"].to_pylist(), batch["pivot"].to_pylist()
        rows, sizes, pivot_sizes, found = [], [], [], []
        for row, shingles in enumerate(shingle_sets(batch["text"])):
            if ids[row] == pivots[row]:
                name, pivot = ids[row], shingles
                continue
            assert name == pivots[row], "a member stands before its pivot"
            rows.append(row)
            sizes.append(len(shingles))
            pivot_sizes.append(len(pivot))
            found.append(np.setxor1d(shingles, pivot, assume_unique=True).view(np.int64))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        kept = pa.array(rows, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"].take(kept),
                batch["pivot"].take(kept),
                batch["members"].take(kept),
                pa.array(sizes, pa.int64()),
                pa.array(pivot_sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))),
            ],
            ["id", "pivot", "members", "n", "n_pivot", "diff"],
        )


def _families(classes: DataFrame) -> DataFrame:
    """``(id, pivot, members)`` of the documents that meet another one in some table.

    The pivot is the member whose short keys most others share, ``members`` the
    size of the family.
    """
    keys = classes.select("id", F.posexplode("keys").alias("place", "key"))
    common = keys.groupBy("key").agg(F.count("*").alias("sharers")).where("sharers > 1")
    side = lambda test: F.collect_list(F.when(test, F.col("key")))
    sharing = (
        keys.join(common, "key")
        .groupBy("id")
        .agg(
            side(F.col("place") < KEYS).alias("a"),
            side(F.col("place") >= KEYS).alias("b"),
            F.struct(F.sum("sharers"), "id").alias("rank"),
        )
        .where("size(a) > 0 AND size(b) > 0")
        .checkpoint()
    )
    pairs = F.flatten(F.transform("a", lambda x: F.transform("b", lambda y: F.xxhash64(x, y))))
    tables = sharing.select("id", "rank", F.explode(pairs).alias("bucket"))
    leaders = tables.groupBy("bucket").agg(F.count("*").alias("members"), F.max("rank").alias("leader")).where("members > 1")
    # A document is tied to the highest of its leaders, and that one to the others:
    # the same components, but most members of a family name the same few leaders.
    led = tables.join(leaders, "bucket").groupBy("id").agg(F.max("leader")["id"].alias("top"), F.collect_set("leader.id").alias("all"))
    ties = F.explode(F.concat(F.array(F.struct(F.col("id").alias("a"), F.col("top").alias("b"))), F.transform("all", lambda x: F.struct(x.alias("a"), F.col("top").alias("b")))))
    edges = led.select(ties.alias("tie")).select("tie.*")
    members = connected_components(edges).withColumnsRenamed({"node": "id", "component": "family"})
    members = members.join(sharing.select("id", "rank"), "id")
    pivots = members.groupBy("family").agg(F.max("rank")["id"].alias("pivot"), F.count("*").alias("members"))
    return members.join(pivots, "family").select("id", "pivot", "members")


def _slice() -> Column:
    """The slice of its family that a document is in."""
    return F.expr(f"pmod(xxhash64(id), ceil(members / {FAMILY_SLICE}))").alias("slice")


def _all_slices() -> Column:
    return F.expr(f"sequence(0L, ceil(members / {FAMILY_SLICE}) - 1)")


def _with_differences(documents: DataFrame, families: DataFrame) -> DataFrame:
    """The members' differences from their pivot; every slice of a family gets a copy of it."""
    slices = F.when(F.col("id") == F.col("pivot"), _all_slices()).otherwise(F.array(_slice()))
    return (
        documents.join(families, "id")
        .select("id", "text", "pivot", "members", F.explode(slices).alias("slice"))
        .repartition("pivot", "slice")
        .sortWithinPartitions("pivot", "slice", F.col("id") != F.col("pivot"))
        .select("id", "text", "pivot", "members")
        .mapInArrow(_differences, "id long, pivot long, members long, n long, n_pivot long, diff array<long>")
    )


def _with_central_pivots(members: DataFrame) -> DataFrame:
    """The same table with every family described from its most central member.

    Seen from a pivot with changes of its own, all other members differ in the
    same shingles, which would make most pairs of them candidates.  The set of
    shingles that more than half of a family have is free of the changes of
    single members; the member nearest to it becomes the pivot.
    """
    sliced = members.withColumn("slice", _slice())
    usual = (
        members.select("pivot", "members", F.explode("diff").alias("s"))
        .groupBy("pivot", "members", "s")
        .agg(F.count("*").alias("sharers"))
        .where("2 * sharers > members")
        .groupBy("pivot", "members")
        .agg(F.collect_list("s").alias("centre"))
        .select("pivot", "centre", F.explode(_all_slices()).alias("slice"))
    )
    distance = F.expr("size(diff) + size(centre) - 2 * size(array_intersect(diff, centre))")
    nearest = (
        sliced.join(usual, ["pivot", "slice"])
        .where(distance < F.size("centre"))
        .groupBy("pivot")
        .agg(F.min(F.struct(distance.alias("distance"), "id"))["id"].alias("id"))
    )
    central = members.join(nearest, ["pivot", "id"]).checkpoint()
    shifts = central.select(
        "pivot",
        F.explode(_all_slices()).alias("slice"),
        F.col("id").alias("central_id"),
        F.col("n").alias("n_central"),
        F.col("diff").alias("shift"),
    )
    shifted = F.array_union(F.array_except("diff", "shift"), F.array_except("shift", "diff"))
    others = (
        sliced.join(shifts, ["pivot", "slice"], "left")
        .where("central_id IS NULL OR id != central_id")
        .select(
            "id",
            F.coalesce("central_id", "pivot").alias("pivot"),
            "members",
            "n",
            F.coalesce("n_central", "n_pivot").alias("n_pivot"),
            F.when(F.col("central_id").isNull(), F.col("diff")).otherwise(shifted).alias("diff"),
        )
    )
    return others.union(central.selectExpr("pivot", "id", "members", "n_pivot", "n", "diff"))


def _comparable(members: DataFrame) -> DataFrame:
    """Members of families that are not all near their pivot, without those that cannot be linked to any other member.

    ``shared`` holds the differing shingles that other members differ in too,
    rarest first, ``own`` the number of the rest.  What only two members have
    themselves always tells them apart, so a third of a set is too much.
    """
    unsettled = members.where("NOT near").select("pivot", "members").distinct()
    unsettled = unsettled.select("pivot", F.explode(_all_slices()).alias("slice"))
    shingles = members.withColumn("slice", _slice()).join(unsettled, ["pivot", "slice"], "left_semi")
    shingles = shingles.withColumn("s", F.explode("diff")).drop("diff", "slice")
    counts = shingles.groupBy("pivot", "s").agg(F.count("*").alias("sharers")).where("sharers > 1")
    rarest = F.array_sort(F.collect_list(F.struct("sharers", "s")))["s"]
    found = shingles.join(counts, ["pivot", "s"]).groupBy("pivot", "members", "id", "n", "n_pivot", "d", "near").agg(rarest.alias("shared"))
    return found.withColumn("own", F.expr("d - size(shared)")).where("3 * own <= n")


def _likely_pairs(comparable: DataFrame) -> DataFrame:
    """``(a, b)``: for each member far from its pivot a few others that probably are like it.

    Like members have differences of like size with the same least hashes.  One
    member leads all those of about one size with a least hash in common, and is
    the partner of the others and of those that differ a little more.
    """
    least = F.transform(F.sequence(F.lit(1), F.lit(LIKELY_HASHES)), lambda k: F.struct(k, F.array_min(F.transform("shared", lambda s: F.xxhash64(s, k)))))
    keyed = comparable.select("pivot", "members", "id", "near", F.expr("int(ln(d) / ln(1.15))").alias("size"), F.explode(least).alias("least"))
    leaders = keyed.groupBy("pivot", "least", "size").agg(F.min("id").alias("b"), F.first("members").alias("members"))
    leaders = leaders.select("pivot", "least", "size", "b", F.explode(_all_slices()).alias("slice"))
    sizes = F.explode(F.expr("array(size, size - 1)")).alias("size")
    followers = keyed.where("NOT near").select("pivot", "least", sizes, F.col("id").alias("a"), _slice())
    return followers.join(leaders, ["pivot", "least", "size", "slice"]).where("a != b").select("a", "b").distinct()


def _like_pairs(pairs: DataFrame, comparable: DataFrame) -> DataFrame:
    """Those of ``pairs`` that share three quarters of their union, with the node that stands for each: near members are their pivot.

    With d the size of the symmetric difference of two sets, three quarters of
    their union are shared exactly if 7 d <= the sum of their sizes.
    """
    node = F.when(F.col("near"), F.col("pivot")).otherwise(F.col("id"))
    whole = lambda x: comparable.select(
        F.col("id").alias(x), node.alias(f"node_{x}"), F.col("n").alias(f"n_{x}"), F.col("own").alias(f"own_{x}"), F.col("shared").alias(f"shared_{x}")
    )
    apart = F.expr("own_a + own_b + size(shared_a) + size(shared_b) - 2 * size(array_intersect(shared_a, shared_b))")
    like = pairs.join(whole("a"), "a").join(whole("b"), "b").where(7 * apart <= F.col("n_a") + F.col("n_b"))
    return like.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _remaining_pairs(comparable: DataFrame, groups: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs that may be linked and are in different ``groups`` so far.

    Most members are in their pivot's group by now.  They are not compared with
    each other, only with the members outside of it.
    """
    of = lambda name, node: groups.select(F.col("node").alias(node), F.col("component").alias(name))
    known = comparable.withColumn("node", F.expr("if(near, pivot, id)")).join(of("group", "node"), "node", "left").join(of("main", "pivot"), "pivot", "left")
    known = known.withColumn("group", F.coalesce("group", "node")).withColumn("loose", F.col("group") != F.coalesce("main", "pivot"))
    known = known.withColumn("added", F.expr("(n - n_pivot + d) / 2")).withColumn("lost", F.expr("(n_pivot - n + d) / 2"))
    # A partner that is not linked to the pivot, and no nearer to it, shares at
    # least `need` of the d differing shingles, so one of any d - need + 1.  Take
    # the rarest; those that no other member has are not among `shared`.  For a
    # near member the first bound is the greatest and holds for nearer partners too.
    need = F.expr("greatest((7 * d + n_pivot - n) div 14 + 1, ceil((6 * d - n) / 6), 1)")
    facts = ["id", "n", "d", "own", "added", "lost", "group"]
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in facts]
    probes = known.withColumn("probes", F.greatest(F.lit(0), F.size("shared") - need + 1).cast("int"))
    probes = probes.select("pivot", "near", "loose", *side("a"), F.explode(F.slice("shared", F.lit(1), F.col("probes"))).alias("s"))
    far = known.where("NOT near").select("pivot", F.col("loose").alias("loose_b"), *side("b"), F.explode("shared").alias("s"))
    may_link = F.expr(
        "group_a != group_b AND (near OR d_a < d_b OR d_a = d_b AND id_a < id_b) "
        "AND 7 * greatest(own_a + own_b + abs(d_a - own_a - d_b + own_b), abs(added_a - added_b) + abs(lost_a - lost_b)) <= n_a + n_b"
    )
    with_loose = probes.join(far.where("loose_b"), ["pivot", "s"]).where(may_link)
    from_loose = probes.where("loose").join(far.where("NOT loose_b"), ["pivot", "s"]).where(may_link)
    return with_loose.union(from_loose).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _links(members: DataFrame) -> DataFrame:
    """``(a, b)``: links enough to give every component.

    Members near their pivot are linked to it.  The others are first tried with a
    few likely partners, which joins most of them; only what is still apart
    then needs an exact search.
    """
    members = members.withColumn("d", F.size("diff")).withColumn("near", F.expr("7 * d <= n + n_pivot"))
    comparable = _comparable(members).checkpoint()
    likely = _like_pairs(_likely_pairs(comparable), comparable).checkpoint()
    remaining = _like_pairs(_remaining_pairs(comparable, connected_components(likely)), comparable)
    near = members.where("near").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    return near.union(likely).union(remaining)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for each document.

    Two documents are linked if their sets of distinct five-word shingles share
    at least three quarters of their union.  ``component_id`` is the smallest
    id that can be reached over links; that document is kept.  Ids are whole
    numbers and should be unique; repeated rows get the same answer.  Rows
    without words are linked to nothing.  Rows without an id get no component
    and are kept.
    """
    spark = documents.sparkSession
    shared_root(spark)
    folder = run_folder(spark, "near-duplicates")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(_sketch, "id long, n long, set_a long, set_b long, keys array<long>")
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    same_set = ["n", "set_a", "set_b"]
    known = sketches.where("n > 0 AND id IS NOT NULL")
    classes = known.groupBy(*same_set).agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")).checkpoint()
    _with_differences(texts, _families(classes)).write.parquet(f"{folder}/differences")
    _with_central_pivots(spark.read.parquet(f"{folder}/differences")).write.parquet(f"{folder}/members")
    components = connected_components(_links(spark.read.parquet(f"{folder}/members")))
    first = classes.join(components.withColumnRenamed("node", "id"), "id", "left")
    first = first.select(*same_set, F.coalesce("component", "id").alias("class_component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("class_component", "id"))
    return (
        sketches.join(first, same_set, "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
