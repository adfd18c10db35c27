"""Declared schemas of every table the pipeline writes or reads.

Declaring them keeps empty results typed and makes readers independent of
whatever a first batch happened to contain.
"""

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Field codes of the crawl layout; passages use a single field with code 0.
FIELD_CODES = {"title": 0, "headings": 1, "body": 2}
PASSAGE_FIELD = 0

CORPUS = _struct(("docid", S), ("title", S), ("headings", S), ("body", S), ("shard", I), ("byte_offset", L))
PASSAGES = _struct(("line_id", L), ("identifier", S), ("body", S))
FIELDS = _struct(("identifier", S), ("field", L), ("field_text", S))
MENTIONS = _struct(("identifier", S), ("field", L), ("text", S), ("start_pos", L), ("end_pos", L),
                   ("score", D), ("tag", S))
LINKS = _struct(("doc_id", S), ("field", L), ("start_pos", L), ("end_pos", L), ("entity", S),
                ("ed_score", D), ("tag", S), ("md_score", D))
TOKENS = _struct(("identifier", S), ("field", L), ("token_no", I), ("text", S), ("start_pos", L), ("end_pos", L))
SPAN = _struct(("start_pos", L), ("length", L), ("tag", S), ("score", D))
EXPORT_ELEMENT = _struct(("entity_id", L), ("start_pos", L), ("end_pos", L), ("entity", S),
                         ("details", _struct(("tag", S), ("md_score", D))))
EXPORT_ARRAY = T.ArrayType(EXPORT_ELEMENT, True)
