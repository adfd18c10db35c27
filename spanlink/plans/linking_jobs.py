"""Linking jobs: priors, candidates, context scoring and whole linking stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlink.operators import linking, priors, reports
from spanlink.operators.calibration import apply_curve, fit_curve
from spanlink.operators.clusters import nil_clusters
from spanlink.operators.iterative import iterate_coherence
from spanlink.operators.linking import KEY
from spanlink.operators.misspelt import MIN_CHARS, compared_form, match_misspelt
from spanlink.operators.spans import attach_spans as spans_of
from spanlink.operators.weights import fit_weights
from spanlink.plans import inputs
from spanlink.plans.detection_jobs import read_field_mapping
from spanlink.session import run_dir, write_table
from spanlink.sources.corpus import explode_fields


def alias_priors(spark: SparkSession, d: str) -> DataFrame:
    """Prior of each entity given a surface, with its rank."""
    return priors.alias_priors(inputs.aliases(spark, d)).select("surface", "entity", "link_count", "prior", "rank")


def surface_ambiguity(spark: SparkSession, d: str) -> DataFrame:
    """Entities, top prior and prior entropy of each alias surface."""
    return priors.surface_ambiguity(inputs.aliases(spark, d))


def attach_spans(spark: SparkSession, d: str) -> DataFrame:
    """Each field's raw text with its sorted mention spans."""
    return spans_of(inputs.documents(spark, d), inputs.mentions(spark, d))


class _Stage:
    """Shared intermediate frames of one linking run over a data folder.

    Every intermediate (documents with their mentions, candidates, context items,
    pruned candidates, scores) is written once as a table under ``work``
    (by default a new folder under the shared run folder) and read back,
    so later scorers reuse it instead of recomputing the whole chain, and a
    lost executor costs only the unwritten part.
    """

    def __init__(self, spark: SparkSession, d: str, work: str | None = None,
                 fields: dict[str, int] | None = None, person_names: bool = False):
        work = work or f"{run_dir(spark, 'linking')}/work"
        self.person_names = person_names  # short names take the candidates of longer ones
        self.spark, self.d, self.work, self.fields = spark, d, work, fields
        self._memo: dict[str, DataFrame] = {}
        self.marked = self._keep("marked", lambda: linking.mark_mentions(inputs.documents(spark, d), inputs.mentions(spark, d), fields))
        self.surfaces, self.rejected = linking.mention_surfaces(self.marked)
        self.priors = inputs.priors(spark, d)

    def _keep(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            df = make()
            self._memo[name] = write_table(df, f"{self.work}/{name}")
        return self._memo[name]

    def candidates(self) -> DataFrame:
        found = self._keep("candidates", lambda: linking.generate_candidates(self.surfaces, self.priors))
        if not self.person_names:
            return found
        return self._keep("resolved", lambda: linking.resolve_person_mentions(self.surfaces, found, inputs.kb_entities(self.spark, self.d)))

    def context(self) -> DataFrame:
        return linking.mention_context(explode_fields(self.marked, self.fields, "identifier", ("marks",)))

    def items(self) -> DataFrame:
        """Context words per mention with their vectors, or with the rows of vectors that are few enough to send to the tasks."""
        words = inputs.word_vectors(self.spark, self.d)
        if "sent" not in self.__dict__:
            self.sent = linking.WordVectors.send(words)
        return self._keep("items", lambda: linking.context_items(self.context(), words, self.sent))

    def pruned(self) -> DataFrame:
        items = self.items()
        return self._keep("pruned", lambda: linking.prune_candidates(
            self.candidates(), items, inputs.entity_vectors(self.spark, self.d), sent=self.sent))

    def local_scores(self) -> DataFrame:
        pruned, items = self.pruned(), self.items()
        return linking.score_local_context(pruned, items, inputs.entity_vectors(self.spark, self.d), sent=self.sent)


def field_codes(spark: SparkSession, fields: list[str] | None = None,
                fields_path: str | None = None) -> dict[str, int] | None:
    """Field name to code from a list (codes by position) or a stored one-row mapping table.

    Giving both is an error; giving neither means the crawl layout
    (title 0, headings 1, body 2).
    """
    if fields is not None and fields_path is not None:
        raise ValueError("give the field list or the field mapping table, not both")
    if fields_path is not None:
        return read_field_mapping(spark.read.parquet(fields_path))
    if fields is not None:
        return {name: code for code, name in enumerate(fields)}
    return None


def link_by_prior(spark: SparkSession, d: str, out_dir: str | None = None, fields: list[str] | None = None,
                  fields_path: str | None = None) -> DataFrame:
    """Each mention linked to its highest-prior entity; writes links and the misfit mention keys."""
    out = inputs.output_dir(spark, "link_by_prior", out_dir)
    st = _Stage(spark, d, fields=field_codes(spark, fields, fields_path))
    st.rejected.write.parquet(f"{out}/rejected_mentions")
    return write_table(linking.link_by_prior(st.surfaces, linking.generate_candidates(st.surfaces, st.priors, limit=1)), f"{out}/links")


def mention_context(spark: SparkSession, d: str) -> DataFrame:
    """Surface and up to 50 tokens on each side of every mention."""
    return _Stage(spark, d).context()


def generate_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Up to 30 candidates by prior per mention."""
    return _Stage(spark, d).candidates()


def nil_surfaces(spark: SparkSession, d: str) -> DataFrame:
    """Surfaces of mentions no alias covers, by frequency."""
    st = _Stage(spark, d)
    return reports.nil_surfaces(st.surfaces, st.candidates())


def nil_entity_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Surfaces that no alias covers, grouped into proposed new entities."""
    st = _Stage(spark, d)
    return nil_clusters(st.surfaces.join(st.candidates().select(*KEY).distinct(), KEY, "left_anti").select("identifier", "surface"))


def resolve_person_mentions(spark: SparkSession, d: str) -> DataFrame:
    """Candidates after short names borrow those of longer person mentions."""
    return _Stage(spark, d, person_names=True).candidates()


def prune_candidates(spark: SparkSession, d: str) -> DataFrame:
    """At most seven candidates per mention: four by prior, three by context."""
    return _Stage(spark, d).pruned()


def score_local_context(spark: SparkSession, d: str) -> DataFrame:
    """Attention-weighted local context score of every pruned candidate."""
    return _Stage(spark, d).local_scores()


def score_coherence(spark: SparkSession, d: str) -> DataFrame:
    """Coherence of every pruned candidate with neighbouring mentions."""
    st = _Stage(spark, d)
    return linking.score_coherence(st.pruned(), inputs.entity_vectors(spark, d))


def select_links(spark: SparkSession, d: str) -> DataFrame:
    """Winner per mention by log prior plus context similarity."""
    st = _Stage(spark, d)
    pruned = st.pruned().withColumn("score", F.log("prior") + F.col("ctx_sim"))
    return linking.select_links(pruned, st.surfaces)


def _full_scores(st: _Stage) -> tuple[DataFrame, DataFrame]:
    ev = inputs.entity_vectors(st.spark, st.d)
    pruned = st.pruned()
    local = st.local_scores()
    coh = linking.score_coherence(pruned, ev)
    scored = st._keep("scored", lambda: (
        pruned.join(local, [*KEY, "entity"], "left").join(coh, [*KEY, "entity"], "left")
        .select(*KEY, "entity", "prior", "ctx_sim",
                F.coalesce("local_score", F.lit(0.0)).alias("local_score"),
                F.coalesce("coherence", F.lit(0.0)).alias("coherence"))))
    return scored, ev


def link_entities(spark: SparkSession, d: str, out_dir: str | None = None, fields: list[str] | None = None,
                  fields_path: str | None = None) -> DataFrame:
    """Whole linking stage: prior, local context and coherence, one link per non-NIL mention.

    score = ln(prior) + local_score + coherence; ``ed_score`` is the
    winner's softmax share among the mention's pruned candidates.
    """
    out = inputs.output_dir(spark, "link_entities", out_dir)
    st = _Stage(spark, d, work=f"{out}/work", fields=field_codes(spark, fields, fields_path))
    st.rejected.write.parquet(f"{out}/rejected_mentions")
    scored, _ = _full_scores(st)
    scored = scored.withColumn("score", F.log("prior") + F.col("local_score") + F.col("coherence"))
    return write_table(linking.select_links(scored, st.surfaces), f"{out}/links")


def _weighted_choice(scored: DataFrame, weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> DataFrame:
    """Each mention's best entity by weighted prior, context and coherence, with its softmax share as ``ed_score``.

    Scores within 1e-9 of the best tie, and the smallest entity wins.
    """
    score = sum(F.lit(w) * x for w, x in zip(weights, (F.log("prior"), F.col("local_score"), F.col("coherence")), strict=True))
    mention = Window.partitionBy(*KEY)
    scored = scored.withColumn("score", score).withColumn("top", F.max("score").over(mention))
    part = F.exp(F.col("score") - F.col("top"))
    shares = scored.withColumn("ed_score", part / F.sum(part).over(mention))
    return (shares.where("score >= top - 1e-9").groupBy(*KEY).agg(F.min(F.struct("entity", "ed_score")).alias("best"))
            .select(*KEY, "best.entity", "best.ed_score"))


def link_entities_accuracy(spark: SparkSession, d: str, weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> DataFrame:
    """How often linking by weighted prior, context and coherence agrees with the external linker, per tag.

    Short names take the candidates of longer person names.
    """
    scored, _ = _full_scores(_Stage(spark, d, person_names=True))
    return reports.linker_agreement(inputs.links(spark, d), _weighted_choice(scored, weights).withColumnRenamed("identifier", "doc_id"))


def calibrate_link_scores(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Links whose ``calibrated`` score is the share of links like them that the external linker confirms.

    Writes the links, and the fitted curve as ``curve``, with which
    ``operators.calibration.apply_curve`` scores later links.
    """
    out = inputs.output_dir(spark, "calibrate_link_scores", out_dir)
    st = _Stage(spark, d, work=f"{out}/work", person_names=True)
    scored, _ = _full_scores(st)
    links = write_table(linking.with_detector_columns(_weighted_choice(scored), st.surfaces), f"{out}/links")
    external = reports.external_choice(inputs.links(spark, d)).drop("tag")
    examples = links.join(external, ["doc_id", *KEY[1:]]).select("ed_score", (F.col("entity") == F.col("ext")).alias("right"))
    return apply_curve(links, write_table(fit_curve(examples, "ed_score", "right"), f"{out}/curve"), "ed_score")


def link_misspelt_mentions(spark: SparkSession, d: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """Mentions that no alias covers, linked by the alias that is at most one edit away."""
    st = _Stage(spark, d)
    covered = linking.generate_candidates(st.surfaces, st.priors, limit=1).select(*KEY)
    nil = st.surfaces.join(covered, KEY, "left_anti").withColumn("form", compared_form(F.col("surface")))
    matches = match_misspelt(nil, st.priors, min_chars)
    return nil.join(matches, "form").select(F.col("identifier").alias("doc_id"), *KEY[1:], "entity", F.col("prior").alias("ed_score"), "tag",
                                            F.col("score").alias("md_score"), "alias_surface", "edits")


def adapt_aliases_and_relink(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Mentions linked by alias counts that include the external linker's choices, next to their links before.

    Writes the new counts as ``aliases``; the table they come from stays as it is.
    """
    out = inputs.output_dir(spark, "adapt_aliases_and_relink", out_dir)
    st = _Stage(spark, d, work=f"{out}/work")
    external = reports.external_choice(inputs.links(spark, d)).withColumnRenamed("doc_id", "identifier").drop("tag")
    chosen = st.surfaces.join(external, KEY).groupBy("surface", F.col("ext").alias("entity")).agg(F.count("*").alias("link_count"))
    adapted = write_table(priors.alias_totals(inputs.aliases(spark, d).select("surface", "entity", "link_count").unionByName(chosen)), f"{out}/aliases")
    by = lambda known: linking.link_by_prior(st.surfaces, linking.generate_candidates(st.surfaces, known, limit=1))
    old = by(st.priors).select("doc_id", *KEY[1:], F.col("entity").alias("old_entity"))
    return by(priors.alias_priors(adapted)).join(old, ["doc_id", *KEY[1:]], "left")


def fit_link_weights(spark: SparkSession, d: str) -> DataFrame:
    """The weights of prior, context and coherence under which the external linker's choices are likeliest."""
    scored, _ = _full_scores(_Stage(spark, d, person_names=True))
    external = reports.external_choice(inputs.links(spark, d)).withColumnRenamed("doc_id", "identifier")
    features = {"prior": F.log("prior"), "context": F.col("local_score"), "coherence": F.col("coherence")}
    rows = scored.join(external, KEY).select(*KEY, (F.col("entity") == F.col("ext")).alias("chosen"), *(x.alias(f) for f, x in features.items()))
    return fit_weights(rows, list(features), "chosen")


def score_coherence_iterative(spark: SparkSession, d: str) -> DataFrame:
    """Beliefs per candidate after message passing over each field's mentions settles."""
    st = _Stage(spark, d, work=f"{inputs.output_dir(spark, 'score_coherence_iterative', None)}/work")
    scored, ev = _full_scores(st)
    unary = scored.select(*KEY, "entity", (F.log("prior") + F.col("local_score")).alias("unary"))
    return iterate_coherence(unary, ev)


def default_model(pdf: pd.DataFrame) -> pd.Series:
    """Built-in candidate scorer: a fixed linear model over the candidate features."""
    return (np.log(pdf["prior"].clip(lower=1e-12)) + pdf["ctx_sim"] + pdf["local_score"] + pdf["coherence"])


def link_with_model(scored: DataFrame, surfaces: DataFrame, model: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Links chosen by a user's model applied to one document field at a time.

    The model receives every candidate row of one (identifier, field) with
    its features and returns one score per row; the best-scoring candidate
    per mention wins (ties: smallest entity) and ``ed_score`` is its
    softmax share.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch.column("rows")
            pdf, ends = pa.Table.from_struct_array(fields.flatten()).to_pandas(), np.cumsum(fields.value_lengths().to_numpy())
            own = [np.asarray(model(pdf.iloc[a:b].reset_index(drop=True)), dtype=np.float64) for a, b in zip(np.r_[0, ends], ends)]
            pdf = pdf.assign(score=np.concatenate([np.zeros(0), *own])).sort_values([*KEY, "score", "entity"], ascending=[True, True, True, True, False, True])
            part = np.exp(pdf["score"] - pdf.groupby(KEY)["score"].transform("max"))
            best = pdf.assign(ed_score=part / part.groupby([pdf[k] for k in KEY]).transform("sum")).drop_duplicates(KEY)
            yield pa.RecordBatch.from_pandas(best[[*KEY, "entity", "ed_score"]], preserve_index=False)

    # A field is one row, so that batches hold whole fields and the choice is made for many at once.
    chosen = (scored.groupBy("identifier", "field").agg(F.collect_list(F.struct(*scored.columns)).alias("rows")).select("rows")
              .mapInArrow(pick, "identifier string, field bigint, start_pos bigint, end_pos bigint, entity string, ed_score double"))
    return (chosen.join(surfaces.select(*KEY, "tag", "score"), KEY)
            .select(F.col("identifier").alias("doc_id"), "field", "start_pos", "end_pos", "entity", "ed_score",
                    "tag", F.col("score").alias("md_score")))


def link_with_user_model(spark: SparkSession, d: str, model: Callable[[pd.DataFrame], pd.Series] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Linking stage where a user's model scores candidates per document field."""
    out = inputs.output_dir(spark, "link_with_user_model", out_dir)
    st = _Stage(spark, d, work=f"{out}/work")
    scored, _ = _full_scores(st)
    return write_table(link_with_model(scored, st.surfaces, model or default_model), f"{out}/links")
