"""Fingerprint documents as Merkle trees, using only column expressions.

The leaves are paragraphs, delimited by line feeds. Sections use content-defined chunking: one ends
after a blank paragraph, or after one in eight of the others, selected by digest. An insertion
therefore changes only the sections it touches. Equal roots imply equal texts, and a comparison
descends only into sections whose digests differ. Each leaf also stores a signature per sentence,
which distinguishes a lightly edited paragraph from a new one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A paragraph ends its section if its hex digest sorts before this value (one in eight do).
_SECTION_BOUNDARY_THRESHOLD = "2"
# Sentences are delimited by full stops. Splitting on a single literal bypasses the regex engine.
_FULL_STOP_PATTERN = r"\."
# The bits of a sentence signature that hold its length. The remaining bits hold its hash.
_SIZE_MASK = 2**31 - 1


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the root digest as ``fingerprint``, and the full ``tree`` for each row.

    A null text is treated as empty, which is one empty paragraph. Rows are processed independently,
    so null and duplicate ids pass through. Other columns are ignored.
    """
    trees = docs.select("doc_id", build_merkle_tree(F.col("text")).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of the ``root`` digest, the ``size`` and the ``sections`` with their paragraphs.

    Each section and paragraph has a ``digest`` (hex SHA-256), and a ``start`` and ``size`` in code
    points. Sizes include a trailing line feed, even for the last paragraph, which has none. The
    signatures in ``sentences`` are used only to measure similarity and do not affect any digest.
    """

    def build_section(paragraphs: Column) -> Column:
        return F.struct(
            _digest("section", F.array_join(paragraphs["digest"], "")).alias("digest"),
            paragraphs[0]["start"].alias("start"),
            _array_sum(paragraphs["size"]).alias("size"),
            paragraphs.alias("paragraphs"),
        )

    def build_root(sections: Column) -> Column:
        return F.struct(
            _digest("document", F.array_join(sections["digest"], "")).alias("root"),
            _array_sum(sections["size"]).alias("size"),
            sections.alias("sections"),
        )

    def is_section_end(paragraph: Column, _: Column) -> Column:
        return (paragraph["size"] == 1) | (
            paragraph["digest"] < _SECTION_BOUNDARY_THRESHOLD
        )

    paragraphs = _build_paragraph_nodes(F.coalesce(text, F.lit("")))
    return _let(
        F.transform(_split_array(paragraphs, is_section_end), build_section), build_root
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees, returning a struct of ``equal``, ``likeness`` and ``edits``.

    ``edits`` holds the ``start`` and ``end`` in the new text of paragraphs that are absent from the
    old text, or occur less often in it; swap the trees to locate deletions. ``likeness`` is the
    fraction of both texts covered by common paragraphs, or by distinct sentences shared among the
    remaining paragraphs. Moving a paragraph therefore changes only ``equal``.
    """

    def compare(trees: Column) -> Column:
        def build_result(changed: Column) -> Column:
            edits = changed["new"]
            common_size = (
                trees["new"]["size"]
                - _array_sum(edits["size"])
                + _common_sentence_size(changed)
            )
            return F.struct(
                is_equal.alias("equal"),
                (2 * common_size / (trees["old"]["size"] + trees["new"]["size"])).alias(
                    "likeness"
                ),
                F.sort_array(F.transform(edits, _paragraph_span)).alias("edits"),
            )

        is_equal = trees["old"]["root"] == trees["new"]["root"]
        roots = (
            F.filter(F.array(trees[side]), lambda _: ~is_equal)
            for side in ("old", "new")
        )
        sections = _unmatched_children(_old_new_struct(*roots), "sections")
        return _let(_unmatched_children(sections, "paragraphs"), build_result)

    return _let(_old_new_struct(old, new), compare)


def _build_paragraph_nodes(text: Column) -> Column:
    def build_leaf(line: Column, start: Column) -> Column:
        return F.struct(
            _digest("paragraph", line).alias("digest"),
            start.alias("start"),
            (F.length(line) + 1).cast("long").alias("size"),
            F.transform(F.split(line, _FULL_STOP_PATTERN), _sentence_signature).alias(
                "sentences"
            ),
        )

    def build_leaves(lines: Column) -> Column:
        return F.zip_with(
            lines,
            _exclusive_prefix_sum(F.transform(lines, lambda line: F.length(line) + 1)),
            build_leaf,
        )

    return _let(F.split(text, "\n"), build_leaves)


def _sentence_signature(sentence: Column) -> Column:
    """Pack hash and length into one long, as Spark intersects struct arrays in quadratic time."""
    return F.xxhash64(sentence).bitwiseAND(~_SIZE_MASK) + F.length(sentence)


def _common_sentence_size(paragraphs: Column) -> Column:
    signatures = (F.flatten(paragraphs[side]["sentences"]) for side in ("old", "new"))
    return _array_sum(
        F.transform(
            F.array_intersect(*signatures), lambda sig: sig.bitwiseAND(_SIZE_MASK)
        )
    )


def _exclusive_prefix_sum(sizes: Column) -> Column:
    """Compute exclusive prefix sums with a Hillis-Steele scan; appending would be quadratic."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        shifted = F.transform(
            values, lambda _, i: F.coalesce(F.get(values, i - 1), F.lit(0))
        )
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int"))
        return F.aggregate(steps, shifted.cast("array<long>"), scan_step)

    return _let(sizes, scan)


def _unmatched_children(parents: Column, level: str) -> Column:
    """Return the ``old`` and ``new`` children left after matching them one-to-one by digest."""

    def flatten_children(nodes: Column) -> Column:
        return _old_new_struct(
            F.flatten(nodes["old"][level]), F.flatten(nodes["new"][level])
        )

    def index_digests(
        nodes: Column, encode_index: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            nodes,
            lambda node, i: F.struct(
                node["digest"].alias("digest"), encode_index(i).alias("place")
            ),
        )

    def get_unmatched_indices(group: Column) -> Column:
        """Return a digest's unmatched indices. Old nodes have negative ones, so they sort first."""
        count_diff = F.size(group) - 2 * F.size(
            F.filter(group, lambda entry: entry["place"] < 0)
        )
        return _let(
            count_diff,
            lambda n: F.slice(group["place"], F.when(n > 0, -n).otherwise(1), F.abs(n)),
        )

    def find_unmatched(nodes: Column) -> Column:
        def select_nodes(indices: Column) -> Column:
            return _old_new_struct(
                F.transform(F.filter(indices, lambda i: i < 0), lambda i: old[-1 - i]),
                F.transform(F.filter(indices, lambda i: i >= 0), lambda i: new[i]),
            )

        old, new = nodes["old"], nodes["new"]
        merged = F.concat(
            index_digests(old, lambda i: -1 - i), index_digests(new, lambda i: i)
        )
        groups = _split_array(
            F.sort_array(merged), lambda a, b: a["digest"] != b["digest"]
        )
        return _let(F.flatten(F.transform(groups, get_unmatched_indices)), select_nodes)

    return _let(_let(parents, flatten_children), find_unmatched)


def _old_new_struct(old: Column, new: Column) -> Column:
    return F.struct(old.alias("old"), new.alias("new"))


def _split_array(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into chunks between adjacent elements for which ``is_boundary`` is true."""

    def split_chunks(values: Column) -> Column:
        def get_chunk_end(item: Column, i: Column) -> Column:
            return F.when(
                (i == F.size(values) - 1) | is_boundary(item, F.get(values, i + 1)),
                i + 1,
            )

        def slice_chunk(ends: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.slice(values, start + 1, ends[i] - start)

        return _let(
            F.array_compact(F.transform(values, get_chunk_end)),
            lambda ends: F.transform(ends, lambda _, i: slice_chunk(ends, i)),
        )

    return _let(items, split_chunks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _array_sum(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size)


def _paragraph_span(paragraph: Column) -> Column:
    end = paragraph["start"] + paragraph["size"] - 1
    return F.struct(paragraph["start"].alias("start"), end.alias("end"))
