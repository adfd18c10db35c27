"""Dictionary (gazetteer) mention detection.

Each field is cut into pieces that cover every character: runs of letters,
digits and invisible characters, runs of white space, and single other
characters.  A dictionary surface is matched where a run of consecutive
pieces, with U+200C, U+FE0F and U+FEFF removed, equals it exactly and the
characters on both sides are not letters or digits.  Offsets are code points
of the raw field text, so they still cover removed invisible characters.

A dictionary that is small enough becomes an automaton: a trie of pieces whose
failure links lead to the longest other beginning of a surface.  It is sent to
all tasks, and each text is read once, however long the surfaces are.

A larger one is joined: pieces come from ``posexplode`` of one regex extraction,
their offsets are running sums in a window partitioned by the document key, and
the n-grams of pieces that start some surface are joined on the exact string with
the dictionary.  Overlaps resolve leftmost, then longest, in both cases.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlink.functions.text import (ALNUM_CLASS, INVISIBLE, PIECE_PATTERN, is_space, leading_invisible,
                                     strip_invisible, trailing_invisible)
from spanlink.operators.priors import top_entity_per_surface
from spanlink.session import broadcast_if_small, is_small, share

#: The largest dictionary that tasks get as an automaton: surfaces, and their approximate bytes.  It takes some 200 MB in a worker.
AUTOMATON_SURFACES = 400_000
AUTOMATON_BYTES = 64 * 1024 * 1024

_FIRST_PIECE = rf"(?sU)^(?:[{ALNUM_CLASS}]+|.)"


def build_dictionary(aliases: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """Dictionary of surfaces with positive total count.

    Columns ``surface, first_piece, n_pieces, entity, prior, tag``: the
    surface's highest-prior entity (ties: smallest title), its prior and its
    knowledge-base type.
    """
    top = top_entity_per_surface(aliases, kb_entities)
    return (top.withColumn("first_piece", F.regexp_extract("surface", _FIRST_PIECE, 0))
            .withColumn("n_pieces", F.size(F.regexp_extract_all("surface", F.lit(PIECE_PATTERN), F.lit(0)))))


def field_pieces(fields: DataFrame, keys: list[str]) -> DataFrame:
    """Pieces of every non-empty field with raw offsets and cleaned text.

    ``kind`` is ``W`` (letters or digits), ``S`` (white space), ``P`` (other
    single character) or ``E`` (only invisible characters).  ``first`` and
    ``last_end`` are the raw positions of the first and after the last
    visible character.
    """
    part = [*keys, "field"]
    exploded = (fields.where(F.length("field_text") > 0)
                .select(*part, F.posexplode(F.regexp_extract_all("field_text", F.lit(PIECE_PATTERN), F.lit(0)))
                        .alias("pos", "raw")))
    before = Window.partitionBy(*part).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("raw")).over(before), F.lit(0)).cast("bigint")
    clean = strip_invisible(F.col("raw"))
    kind = (F.when(clean == "", "E").when(is_space(clean), "S")
            .when(clean.rlike(rf"(?U)^[{ALNUM_CLASS}]"), "W")
            .otherwise("P"))
    return (exploded.withColumn("raw_start", start)
            .select(*part, "pos", clean.alias("clean"), kind.alias("kind"),
                    (F.col("raw_start") + leading_invisible(F.col("raw"))).alias("first"),
                    (F.col("raw_start") + F.length("raw") - trailing_invisible(F.col("raw"))).alias("last_end")))


def _resolve_overlaps(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Leftmost, then longest: keep a greedy, non-overlapping choice per field.

    The longest match per start is kept first.  Runs of mutually reachable
    overlaps (clusters) are numbered with a running maximum of ends, and
    each cluster's few sorted matches are folded left to right, keeping a
    match when it starts at or after the end of the last kept one.  Matches
    are a small table next to the text, and a cluster is bounded by the
    length of one overlapping stretch of text.
    """
    part = [*keys, "field"]
    longest = (matches.groupBy(*part, "start_pos")
               .agg(F.max_by(F.struct("end_pos", "text", "extra"), F.col("end_pos")).alias("m"))
               .select(*part, "start_pos", "m.end_pos", "m.text", "m.extra"))
    w = Window.partitionBy(*part).orderBy("start_pos")
    prev_end = F.max("end_pos").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = longest.withColumn("new", prev_end.isNull() | (prev_end <= F.col("start_pos")))
    flagged = flagged.withColumn("cluster", F.sum(F.col("new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    fold = """aggregate(array_sort(ms),
                  named_struct('last', CAST(-1 AS BIGINT), 'keep', slice(ms, 1, 0)),
                  (acc, x) -> IF(x.start_pos >= acc.last,
                                 named_struct('last', x.end_pos, 'keep', array_append(acc.keep, x)),
                                 acc),
                  acc -> acc.keep)"""
    return (flagged.groupBy(*part, "cluster")
            .agg(F.collect_list(F.struct("start_pos", "end_pos", "text", "extra")).alias("ms"))
            .select(*part, F.explode(F.expr(fold)).alias("m"))
            .select(*part, "m.start_pos", "m.end_pos", "m.text", "m.extra"))


class Automaton:
    """Finds the surfaces of a dictionary in texts, piece by piece."""

    def __init__(self, dictionary: pa.Table):
        self.rows = dictionary.combine_chunks()
        self.piece = regex.compile(r"(?s)[\p{L}\p{N}][\p{L}\p{N}%s]*|[\p{White_Space}\x1c-\x1f][\p{White_Space}\x1c-\x1f%s]*|.[%s]*" % ((INVISIBLE,) * 3))
        self.word = regex.compile(r"[\p{L}\p{N}]")
        self.drop = dict.fromkeys(map(ord, INVISIBLE))
        self.next: list[dict[str, int]] = [{}]
        self.fail, self.depth = [0], [0]
        #: For each state, the surface that ends there, and the nearest state on its way of failures where another one does.
        self.surface, self.shorter = [-1], [0]
        for number, surface in enumerate(dictionary["surface"].to_pylist()):
            state = 0
            for piece in self.piece.findall(surface):
                if piece not in self.next[state]:
                    self.next[state][piece] = len(self.next)
                    self.next.append({})
                    self.fail.append(0)
                    self.depth.append(self.depth[state] + 1)
                    self.surface.append(-1)
                    self.shorter.append(0)
                state = self.next[state][piece]
            self.surface[state] = number
        waiting = deque(self.next[0].values())
        while waiting:
            state = waiting.popleft()
            for piece, after in self.next[state].items():
                self.fail[after] = fail = self._step(self.fail[state], piece)
                self.shorter[after] = fail if self.surface[fail] >= 0 else self.shorter[fail]
                waiting.append(after)

    def _step(self, state: int, piece: str) -> int:
        while (after := self.next[state].get(piece)) is None:
            if not state:
                return 0
            state = self.fail[state]
        return after

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """``start, end, row`` of the matches that are leftmost and then longest, in order."""
        raw = self.piece.findall(text)
        pieces = raw if text.isascii() or not any(c in text for c in INVISIBLE) else [p.translate(self.drop) for p in raw]
        if pieces and not pieces[0]:  # only a text's first piece can be invisible as a whole
            before, raw, pieces = len(raw[0]), raw[1:], pieces[1:]
        else:
            before = 0
        word, longest, state, first = self.word.match, {}, 0, self.next[0].get
        for i, piece in enumerate(pieces):
            state = self._step(state, piece) if state else first(piece, 0)
            ended = state if self.surface[state] >= 0 else self.shorter[state]
            while ended:
                start = i + 1 - self.depth[ended]
                inside_word = (start and not word(pieces[start]) and word(pieces[start - 1])) or (
                    i + 1 < len(pieces) and not word(piece) and word(pieces[i + 1]))
                if not inside_word:
                    longest[start] = (i, self.surface[ended])  # later ones are longer
                ended = self.shorter[ended]
        out, free, places = [], 0, list(accumulate(map(len, raw), initial=before)) if longest else []
        for start in sorted(longest):
            last, number = longest[start]
            if start >= free:
                out.append((places[start], places[last] + len(raw[last].rstrip(INVISIBLE)), number))
                free = last + 1
        return out


def _match_batches(batches: Iterator[pa.RecordBatch], automaton: Callable[[], Automaton], part: list[str]) -> Iterator[pa.RecordBatch]:
    found = automaton()
    for batch in batches:
        hits = [(i, *hit) for i, text in enumerate(batch.column("field_text")) if text.is_valid for hit in found.matches(text.as_py())]
        texts, starts, ends, rows = (pa.array([h[k] for h in hits], pa.int64()) for k in range(4))
        own = found.rows.take(rows).combine_chunks()
        columns = {c: batch.column(c).take(texts) for c in part} | {"text": own["surface"], "start_pos": starts, "end_pos": ends} | {
            c: own[c] for c in ("entity", "prior", "tag")}
        yield from pa.table(columns).to_batches()


def match_dictionary(fields: DataFrame, dictionary: DataFrame, keys: list[str] | None = None,
                     max_pieces: int | None = None) -> DataFrame:
    """All leftmost-longest dictionary matches of the given fields.

    ``fields`` has ``*keys, field, field_text``.  Returns
    ``*keys, field, text, start_pos, end_pos, entity, prior, tag`` with the
    matched surface as ``text``.
    """
    known = dictionary.select("surface", "entity", "prior", "tag")
    if not is_small(known, AUTOMATON_SURFACES, AUTOMATON_BYTES):
        return join_dictionary(fields, dictionary, keys, max_pieces)
    part = [*(keys or ["identifier"]), "field"]
    automaton = share(fields.sparkSession, Automaton(known.toArrow()))
    text = T.StructType.fromDDL("text string, start_pos bigint, end_pos bigint")
    schema = T.StructType([*(fields.schema[c] for c in part), *text, *(known.schema[c] for c in ("entity", "prior", "tag"))])
    return fields.select(*part, "field_text").mapInArrow(lambda batches: _match_batches(batches, automaton, part), schema)


def join_dictionary(fields: DataFrame, dictionary: DataFrame, keys: list[str] | None = None, max_pieces: int | None = None) -> DataFrame:
    """``match_dictionary`` for dictionaries of any size, as a join of n-grams with the surfaces."""
    keys = keys or ["identifier"]
    part = [*keys, "field"]
    if max_pieces is None:
        max_pieces = dictionary.agg(F.max("n_pieces")).first()[0] or 1
    span = int(max_pieces)
    pieces = field_pieces(fields, keys).where("kind <> 'E'")
    w = Window.partitionBy(*part).orderBy("pos")
    # Piece k after the start: its cleaned text, kind and raw end, as plain
    # columns so every n-gram below is a native concat inside generated code.
    nxt = [(F.col("clean"), F.col("kind"), F.col("last_end"))]
    for k in range(1, span + 1):
        nxt.append((F.lead("clean", k).over(w), F.lead("kind", k).over(w), F.lead("last_end", k).over(w)))
    with_next = pieces.withColumn("prev_kind", F.lag("kind").over(w))
    for k in range(1, span + 1):
        with_next = (with_next.withColumn(f"_c{k}", nxt[k][0]).withColumn(f"_k{k}", nxt[k][1])
                     .withColumn(f"_e{k}", nxt[k][2]))
    firsts = broadcast_if_small(dictionary.select(F.col("first_piece").alias("clean")).distinct())
    starts = (with_next.where(F.col("kind").isin("W", "P"))
              .join(firsts, "clean", "left_semi")
              .where((F.col("kind") == "W") | ~F.coalesce(F.col("prev_kind") == "W", F.lit(False))))
    clean = [F.col("clean")] + [F.col(f"_c{k}") for k in range(1, span + 1)]
    kind = [F.col("kind")] + [F.col(f"_k{k}") for k in range(1, span + 1)]
    end = [F.col("last_end")] + [F.col(f"_e{k}") for k in range(1, span + 1)]
    grams = F.array(*[F.struct(F.concat(*clean[:n]).alias("gram"), end[n - 1].alias("end"),
                               kind[n - 1].alias("last_kind"),
                               (kind[n] if n <= span else F.lit(None).cast("string")).alias("next_kind"))
                      for n in range(1, span + 1)])
    cand = (starts.select(*part, "first", F.explode(grams).alias("g"))
            .where(F.col("g.gram").isNotNull() & F.col("g.last_kind").isin("W", "P"))
            .where((F.col("g.last_kind") == "W") | ~F.coalesce(F.col("g.next_kind") == "W", F.lit(False)))
            .select(*part, F.col("first").alias("start_pos"), F.col("g.end").alias("end_pos"),
                    F.col("g.gram").alias("surface")))
    lookup = broadcast_if_small(dictionary.select("surface", "entity", "prior", "tag"))
    matched = (cand.join(lookup, "surface")
               .select(*part, F.col("surface").alias("text"), "start_pos", "end_pos",
                       F.struct("entity", "prior", "tag").alias("extra")))
    resolved = _resolve_overlaps(matched, keys)
    return resolved.select(*part, "text", "start_pos", "end_pos", "extra.entity", "extra.prior", "extra.tag")


def mention_rows(matches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Seven-column mention rows (plus extra keys) of ``match_dictionary`` output; score 1.0."""
    keys = keys or ["identifier"]
    return matches.select(*keys, "field", "text", "start_pos", "end_pos", F.lit(1.0).alias("score"), "tag")


def link_rows(matches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Eight-column link rows of ``match_dictionary`` output: each match takes its top-prior entity."""
    keys = keys or ["identifier"]
    return matches.select(*[k for k in keys if k != "identifier"], F.col("identifier").alias("doc_id"), "field",
                          "start_pos", "end_pos", "entity", F.col("prior").alias("ed_score"), "tag",
                          F.lit(1.0).alias("md_score"))


def detect_dictionary_mentions(fields: DataFrame, dictionary: DataFrame, keys: list[str] | None = None,
                               max_pieces: int | None = None) -> DataFrame:
    """Seven-column mention rows (plus extra keys) of dictionary matches; score 1.0."""
    return mention_rows(match_dictionary(fields, dictionary, keys, max_pieces), keys)


def link_dictionary_matches(fields: DataFrame, dictionary: DataFrame, keys: list[str] | None = None,
                            max_pieces: int | None = None) -> DataFrame:
    """Eight-column link rows: every match linked to its surface's top-prior entity."""
    return link_rows(match_dictionary(fields, dictionary, keys, max_pieces), keys)
