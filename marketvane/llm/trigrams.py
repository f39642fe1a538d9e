"""An inverted trigram index for finding the documents that a regular expression may match.

A match of `token|secret` contains either `tok` and `ken`, or `sec` and `ret`. Such a query is
derived from the regex and evaluated by intersecting and unioning posting lists (Cox, 2012).
It can return false positives, but never false negatives. Trigrams are lowercase.
"""

import operator
from collections.abc import Collection, Mapping
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    when,
)

from marketvane.llm.expressions import text_or_empty
from marketvane.operators.relational import add_column_with_barrier

# Disjunctive normal form: an OR of clauses, each a set of trigrams that must all occur.
TrigramQuery = frozenset[frozenset[str]]

MATCH_ALL: TrigramQuery = frozenset({frozenset()})
MAX_ALTERNATIVES = 32
MAX_CLASS_SIZE = 8
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def extract_required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query that every match of `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    return _build_sequence_query(syntax.parse(pattern))


def posting_block() -> Column:
    """Return the block of 64 ids that contains a row's `doc_id`. Null is treated as id 0."""
    return shiftright(_doc_id_or_zero(), 6)


def posting_bit() -> Column:
    """Return the bitmask of a row's `doc_id` within its block."""
    return call_function(
        "shiftleft", lit(1).cast("long"), _doc_id_or_zero().bitwiseAND(63).cast("int")
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the index: per `trigram` and `block`, a `members` bitmap of the documents containing it.

    If `trigrams` is given, only their posting lists are built, which is enough for a single scan.
    Otherwise the index is complete and can be persisted to serve any later regex.
    """
    blocks_df = docs.select(
        posting_block().alias("block"), posting_bit().alias("bit"), "text"
    )
    lowercase_df = add_column_with_barrier(blocks_df, "lower", lower(text_or_empty()))
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all("lower", lit(r"(?=(\p{ASCII}{3}))"))
        )
    else:
        doc_trigrams = array(
            *(when(col("lower").contains(t), t) for t in sorted(trigrams))
        )
    return (
        lowercase_df.select(
            "block", "bit", explode(doc_trigrams.cast("array<string>")).alias("trigram")
        )
        .filter("trigram IS NOT NULL")
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("members"))
    )


def get_query_trigrams(queries: Collection[TrigramQuery]) -> list[str]:
    """Return the distinct trigrams referenced by the queries, sorted."""
    return sorted(
        {trigram for query in queries for clause in query for trigram in clause}
    )


def find_candidate_blocks(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each `block` that has candidates, with one candidate bitmap column per named query."""
    trigrams = get_query_trigrams(queries.values())

    def trigram_bitmap(trigram: str) -> Column:
        return bit_or(when(col("trigram") == trigram, col("members")).otherwise(0))

    def clause_bitmap(clause: frozenset[str]) -> Column:
        return reduce(lambda a, b: a.bitwiseAND(b), map(trigram_bitmap, sorted(clause)))

    bitmaps = [
        reduce(
            lambda a, b: a.bitwiseOR(b), map(clause_bitmap, sorted(query, key=sorted))
        ).alias(name)
        for name, query in queries.items()
    ]
    return (
        postings.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(*bitmaps)
        .filter(reduce(operator.or_, (col(name) != 0 for name in queries)))
    )


def _doc_id_or_zero() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(0))


def _build_sequence_query(nodes) -> TrigramQuery:
    """Build the query for a sequence of regex nodes, merging adjacent literals up to the size limit."""
    query, suffixes = MATCH_ALL, {""}
    for opcode, args in nodes:
        literals = _expand_literals(opcode, args)
        if extended := _concat_literals(suffixes, literals):
            suffixes = extended
            continue
        query = _and_queries(query, _build_literals_query(suffixes))
        suffixes = literals or {""}
        if not literals:
            query = _and_queries(query, _build_subpattern_query(opcode, args))
    return _and_queries(query, _build_literals_query(suffixes))


def _build_subpattern_query(opcode, args) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN or opcode in REPEAT_OPCODES and args[0] > 0:
        return _build_sequence_query(args[-1])
    if opcode is syntax.BRANCH:
        return _simplify_query(
            clause for branch in args[1] for clause in _build_sequence_query(branch)
        )
    return MATCH_ALL


def _expand_literals(opcode, args) -> set[str] | None:
    """Return all strings a regex node matches, lowercased, or None unless they are few and ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode is syntax.IN and len(args) <= MAX_CLASS_SIZE:
        branches = [[member] for member in args]
    elif opcode is syntax.BRANCH:
        branches = args[1]
    elif opcode is syntax.SUBPATTERN:
        branches = [args[-1]]
    elif opcode in REPEAT_OPCODES and args[1] <= MAX_CLASS_SIZE:
        branches = [list(args[2]) * count for count in range(args[0], args[1] + 1)]
    else:
        return None
    expansions = [
        reduce(_concat_literals, (_expand_literals(*node) for node in b), {""})
        for b in branches
    ]
    return _concat_literals(set().union(*expansions), {""}) if all(expansions) else None


def _concat_literals(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if not heads or not tails or len(heads) * len(tails) > MAX_ALTERNATIVES:
        return None
    return {head + tail for head in heads for tail in tails}


def _build_literals_query(literals: set[str]) -> TrigramQuery:
    """Cover each literal with minimal overlap; more trigrams would add posting lists but little precision."""
    minimal_literals = [
        a for a in literals if not any(b != a and b in a for b in literals)
    ]
    if any(len(literal) < 3 for literal in minimal_literals):
        return MATCH_ALL
    return _simplify_query(
        frozenset(literal[: offset + 3][-3:] for offset in range(0, len(literal), 3))
        for literal in minimal_literals
    )


def _and_queries(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    """Return the conjunction of two queries, or the smaller query if it would have too many clauses."""
    if len(left) * len(right) > MAX_ALTERNATIVES and MATCH_ALL not in (left, right):
        return min(left, right, key=len)
    return _simplify_query(a | b for a in left for b in right)


def _simplify_query(clauses) -> TrigramQuery:
    unique_clauses = set(clauses)
    return frozenset(
        clause
        for clause in unique_clauses
        if not any(other < clause for other in unique_clauses)
    )
