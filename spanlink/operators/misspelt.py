"""Find the known name that a misspelt one stands for, at most one edit away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlink.functions.text import strip_space

MIN_CHARS = 5


def compared_form(surface: Column) -> Column:
    """Surfaces are compared without white space at their ends and in lower case."""
    return F.lower(strip_space(surface))


def _without(form: Column, gap: Column) -> Column:
    return F.concat(F.substring(form, F.lit(1), gap), F.substring(form, gap + 2, F.char_length(form)))


def _gaps(forms: DataFrame, side: str) -> DataFrame:
    """Each form once for every character left out, and once whole, where the gap lies behind its end."""
    form, gap = F.col(f"{side}_form"), F.col(f"{side}_gap")
    spread = forms.withColumn(f"{side}_gap", F.explode(F.sequence(F.lit(0), F.char_length(form))))
    return spread.withColumn("rest", F.xxhash64(_without(form, gap)))


def match_misspelt(surfaces: DataFrame, priors: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``form, alias_surface, entity, prior, edits`` for each compared form of ``surfaces`` that has a match in ``priors``.

    An edit inserts, deletes or replaces a character, or swaps two neighbours.
    The match with the fewest edits wins, then the largest ``link_count``, the
    smallest surface and the smallest entity.  Forms shorter than
    ``min_chars`` match nothing.

    Two forms one edit apart are equal once a character is left out of one or
    both, so an equality join finds all pairs.  How many forms share such a
    rest depends on the alphabet and not on the number of surfaces.
    """
    wanted = (surfaces.select(compared_form(F.col("surface")).alias("own_form")).distinct()
              .where(F.char_length("own_form") >= min_chars))
    order = F.struct(-F.col("link_count"), F.col("surface"), F.col("entity"))
    known = (priors.withColumn("known_form", compared_form(F.col("surface"))).where(F.char_length("known_form") >= min_chars - 1)
             .groupBy("known_form").agg(F.min_by(F.struct("surface", "entity", "prior", "link_count"), order).alias("best")))
    a, b, i, j = (F.col(c) for c in ("own_form", "known_form", "own_gap", "known_gap"))
    swapped = (F.abs(i - j) == 1) & (F.substring(a, i + 1, F.lit(1)) == F.substring(b, j + 1, F.lit(1)))
    near = (i == F.char_length(a)) | (j == F.char_length(b)) | (i == j) | swapped
    pairs = _gaps(wanted, "own").join(_gaps(known, "known"), "rest").where(near & (_without(a, i) == _without(b, j)))
    edits = F.when(a == b, 0).otherwise(1)
    rank = F.struct(edits, -F.col("best.link_count"), F.col("best.surface"), F.col("best.entity"))
    return (pairs.groupBy("own_form").agg(F.min_by(F.struct("best", edits.alias("edits")), rank).alias("m"))
            .select(F.col("own_form").alias("form"), F.col("m.best.surface").alias("alias_surface"), "m.best.entity", "m.best.prior", "m.edits"))
