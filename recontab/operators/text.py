"""PDF statement text: ligature repair, statement lines, amounts and rows.

Repair works on whole words of ASCII letters.  The dictionary is compiled to one regular
expression that finds only damaged words, so the rest of the text is never looked up, and
there is no shuffle.  A dictionary too large for that is joined with the distinct words of all
texts instead, and each text is put together again from its tokens.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs
from recontab.sources.tables import RULE_TABLE_MAX_ROWS, broadcast_if_small, fits, setting_rows, spread

LITERAL_DICTIONARY_MAX = 20_000


def pdf_corpus(filings: DataFrame) -> DataFrame:
    """Fetched documents with a body whose source type ends in 'pdf'."""
    return spread(filings.where(F.col("body").isNotNull() & F.col("source_type").endswith("pdf"))
                  .select("raw_id", "company_id", "source_type", "fiscal_year", "fiscal_period", "body"))


def tokens(text: str | Column) -> Column:
    return F.regexp_extract_all(exprs.col(text), F.lit(schemas.TOKEN_PATTERN), 0)


def _capitalised(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 1 << 30))


def _correct(token: Column, exact: Column, fallback: Column, guarded: Column) -> Column:
    """struct(original, corrected, hit) for one token given its lookups."""
    candidate = token.rlike(schemas.REPAIRABLE_TOKEN)
    use_exact = candidate & exact.isNotNull()
    use_fallback = candidate & exact.isNull() & fallback.isNotNull() & ~guarded
    first_upper = F.substring(token, 1, 1).rlike("^[A-Z]$")
    corrected = (F.when(use_exact, exact)
                 .when(use_fallback, F.when(first_upper, _capitalised(fallback)).otherwise(fallback))
                 .otherwise(token))
    return F.struct(token.alias("original"), corrected.alias("corrected"),
                    (use_exact | use_fallback).alias("hit"))


def _below(node: dict) -> str:
    """The regular expression of all endings below a node of a prefix tree."""
    branches = [char + _below(child) for char, child in sorted(node.items()) if char]
    if not branches:
        return ""
    ending = branches[0] if len(branches) == 1 and "" not in node else f"(?:{'|'.join(branches)})"
    return ending + "?" * ("" in node)


def damaged_words_pattern(fixes: dict[str, str], guards: list[str]) -> str | None:
    """One expression that matches exactly the words to be repaired.  The words form a prefix tree,
    so an undamaged word is left at its first letter that no entry shares, however many entries
    there are.  Lower-case entries that aren't guarded match in any case."""
    tree: dict = {}
    for word in fixes:
        if not re.fullmatch("[A-Za-z]+", word):
            continue  # no token reads like this
        any_case = word == word.lower() and word not in guards
        node = tree
        for char in word:
            node = node.setdefault(f"[{char}{char.upper()}]" if any_case else char, {})
        node[""] = {}
    return f"(?<!{schemas.WORD_CHARACTER}){_below(tree)}(?!{schemas.WORD_CHARACTER})" if tree else None


def _literal_repair(corpus: DataFrame, fixes: dict[str, str], guards: list[str]) -> DataFrame:
    """``corpus`` with its damaged words found by one expression and replaced in place.  The
    dictionary is a constant, in parts by the first two letters, and only damaged words are
    looked up in it."""
    pattern = damaged_words_pattern(fixes, guards)
    if pattern is None:
        return corpus.withColumn("fixes", F.array().cast(_FIXES)).withColumn("repaired_text", F.col("body"))
    parts: dict[str, dict] = {}
    for word, repaired in fixes.items():
        parts.setdefault(word[:2].lower(), {})[word] = repaired
    table = F.from_json(F.lit(json.dumps(parts)), "map<string,map<string,string>>")

    def fix(word: Column) -> Column:
        part = F.try_element_at(table, F.lower(F.substring(word, 1, 2)))
        return _correct(word, F.try_element_at(part, word), F.try_element_at(part, F.lower(word)), F.lit(False))

    found = corpus.withColumn("fixes", F.transform(F.regexp_extract_all("body", F.lit(pattern), 0), fix))
    between = F.split("body", pattern, -1)
    text = F.zip_with(between, F.col("fixes.corrected"), lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    return found.withColumn("repaired_text", F.array_join(text, ""))


_FIXES = "array<struct<original:string,corrected:string,hit:boolean>>"


def _joined_fixes(corpus: DataFrame, fixes: DataFrame, guards: DataFrame) -> DataFrame:
    """The same repair for dictionaries too large for a literal map.  Each
    distinct word is looked up once, and only words to be replaced are gathered."""
    words = (exprs.explode_rows(corpus, ["raw_id"], tokens("body"), "_pos", "_tok")
             .where(F.col("_tok").rlike(schemas.REPAIRABLE_TOKEN)))
    exact = fixes.select(F.col("damaged").alias("_tok"), F.col("repaired").alias("_exact"))
    lower = fixes.select(F.col("damaged").alias("_lower"), F.col("repaired").alias("_fallback"))
    guard = guards.select(F.col("word").alias("_lower"), F.lit(True).alias("_guarded"))
    hits = (words.select("_tok").distinct().withColumn("_lower", F.lower("_tok"))
            .join(exact, "_tok", "left").join(lower, "_lower", "left").join(guard, "_lower", "left")
            .select("_tok", _correct(F.col("_tok"), F.col("_exact"), F.col("_fallback"),
                                     F.coalesce(F.col("_guarded"), F.lit(False))).alias("_f")).where("_f.hit"))
    per_doc = words.join(hits, "_tok").groupBy("raw_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_pos").cast("int"), "_f"))).alias("_hits"))
    unchanged = lambda t: F.struct(t.alias("original"), t.alias("corrected"), F.lit(False).alias("hit"))
    fixed = F.transform(tokens("body"), lambda t, i: F.coalesce(F.try_element_at("_hits", i), unchanged(t)))
    return (corpus.join(per_doc, "raw_id", "left").withColumn("fixes", fixed).drop("_hits")
            .withColumn("repaired_text", F.array_join(F.transform("fixes", lambda x: x["corrected"]), "")))


def repair_rules(fixes: DataFrame, guards: DataFrame) -> tuple[dict, list] | None:
    """The dictionary and guard list as literals, or None when too large."""
    if not (fits(fixes, LITERAL_DICTIONARY_MAX) and fits(guards, RULE_TABLE_MAX_ROWS)):
        return None
    table = {r["damaged"]: r["repaired"] for r in setting_rows(fixes.select("damaged", "repaired"))}
    return table, sorted(r["word"] for r in setting_rows(guards.select("word")))


def repaired_corpus(filings: DataFrame, fixes: DataFrame, guards: DataFrame) -> DataFrame:
    """PDF documents with ``repaired_text`` and ``fixes``, which holds each replaced word (``hit``) as
    original and corrected, in text order."""
    corpus, rules = pdf_corpus(filings), repair_rules(fixes, guards)
    return _joined_fixes(corpus, fixes, guards) if rules is None else _literal_repair(corpus, *rules)


def repair_corpus(repaired: DataFrame) -> DataFrame:
    return repaired.select("raw_id", "repaired_text")


def correction_audit(repaired: DataFrame) -> DataFrame:
    """Every replacement in text order, repeats kept."""
    hits = repaired.select("raw_id", F.filter("fixes", lambda x: x["hit"]).alias("_hits"))
    return exprs.explode_rows(hits, ["raw_id"], "_hits", "_p", "_h").select(
        "raw_id", (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("_h.original").alias("original"), F.col("_h.corrected").alias("corrected"),
        F.lit(schemas.CORRECTION_METHOD).alias("method"))


def correction_summary(repaired: DataFrame, shown: int = schemas.FIRST_CORRECTIONS_SHOWN) -> DataFrame:
    originals = F.transform(F.filter("fixes", lambda x: x["hit"]), lambda x: x["original"])
    return (repaired.select("raw_id", originals.alias("_o"))
            .select("raw_id", F.size("_o").cast("bigint").alias("n_corrections"),
                    F.slice("_o", 1, shown).alias("first_originals"),
                    F.greatest(F.size("_o") - shown, F.lit(0)).cast("bigint").alias("n_more")))


def label_list(aliases: DataFrame) -> list[str]:
    """Printed labels in try order."""
    rows = setting_rows(aliases.select("position", "label"))
    return [r["label"] for r in sorted(rows, key=lambda r: r["position"])]


def select_statement_lines(repaired: DataFrame, labels: list[str]) -> DataFrame:
    """Lines that start with a known label (first in try order) and hold no
    ASCII letter after it.  Lines are split at LF and trimmed of white space."""
    lines = exprs.explode_rows(repaired, ["raw_id", "company_id", "fiscal_year"],
                               F.split("repaired_text", "\n", -1), "_i", "_line")
    pattern = label_pattern(labels)
    # Most lines are given up at their first letters, before anything is trimmed.
    likely = F.col("_line").rlike(f"^{schemas.WHITE_SPACE_CLASS}*{pattern.removeprefix('^')}")
    lines = lines.where(likely if labels else F.lit(False)).select(
        "raw_id", "company_id", "fiscal_year", (F.col("_i") + 1).cast("int").alias("line_no"), exprs.strip_ws("_line").alias("_t"))
    t = F.col("_t")
    chosen = lines.where(t.rlike(pattern)).withColumn("label", F.regexp_extract(t, pattern, 1))
    return chosen.select("raw_id", "company_id", "fiscal_year", "line_no", "label",
                         t.substr(F.length("label") + 1, F.lit(1 << 30)).alias("rest"))


def _literal(text: str) -> str:
    """``text`` as a Java regular expression that matches it literally."""
    return "".join("\\" + c if c in _REGEX_PUNCTUATION else c for c in text)


_REGEX_PUNCTUATION = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def label_pattern(labels: list[str]) -> str:
    """One anchored alternation of the labels in try order, each followed by
    a rest without ASCII letters.  Alternatives are tried left to right, so
    group 1 is the first label in try order that fits the line."""
    return "^(" + "|".join(_literal(lab) for lab in labels) + ")(?=[^A-Za-z]*\\z)"


def amount_value(token: Column) -> Column:
    """Signed value of an amount token: '$', ',', '(' and ')' dropped; negative
    only when the token is bracketed on both sides."""
    bracketed = token.startswith("(") & token.endswith(")")
    value = exprs.strip_ws(F.translate(token, "$,()", "")).try_cast("double")
    return F.when(bracketed, -value).otherwise(value)


def _amount_tokens(rest: Column) -> Column:
    return F.regexp_extract_all(rest, F.lit(schemas.AMOUNT_PATTERN), 0)


def extract_amounts(lines: DataFrame) -> DataFrame:
    exploded = exprs.explode_rows(lines, ["raw_id", "line_no"], _amount_tokens(F.col("rest")), "_p", "token")
    return exploded.select("raw_id", "line_no", (F.col("_p") + 1).cast("int").alias("amount_pos"), "token",
                           amount_value(F.col("token")).alias("amount"))


def _has_layout() -> Column:
    """Two amounts, or four and more.  The count is named once, as a filter may work it out again
    for each mention."""
    return ~F.col("_n").isin(0, 1, 3)


def _counted_amounts(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_a", _amount_tokens(F.col("rest"))).withColumn("_n", F.size("_a"))


def unread_statement_lines(lines: DataFrame) -> DataFrame:
    """Statement lines whose number of amounts fits no layout, with that number."""
    return _counted_amounts(lines).where(~_has_layout()).select(
        "raw_id", "company_id", "line_no", "label", F.col("_n").alias("n_amounts"))


def extract_statement_rows(lines: DataFrame) -> DataFrame:
    """Current and prior values by layout: exactly two amounts are (current,
    prior); four or more end in (current, prior); other counts give no row."""
    rows = _counted_amounts(lines).where(_has_layout())
    # Only the two chosen tokens are parsed, as plain expressions.
    current = F.when(F.col("_n") == 2, F.get("_a", 0)).otherwise(F.try_element_at("_a", F.lit(-2)))
    prior = F.when(F.col("_n") == 2, F.get("_a", 1)).otherwise(F.try_element_at("_a", F.lit(-1)))
    return rows.select("raw_id", "company_id", "fiscal_year", "line_no", "label",
                       amount_value(current).alias("current_value"), amount_value(prior).alias("prior_value"))


def canonicalize_labels(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Printed label -> metric name by exact match; unknown labels dropped."""
    names = broadcast_if_small(aliases.select("label", "metric_name"))
    return rows.join(names, "label", "inner").select(
        "raw_id", "company_id", "fiscal_year", "line_no", "label", "metric_name", "current_value", "prior_value")


def unpivot_periods(rows: DataFrame) -> DataFrame:
    """Two pdf_table facts per statement row: the document's year and the one before."""
    dated = rows.where(F.col("fiscal_year").isNotNull())
    years = F.array(F.struct(F.col("fiscal_year").alias("y"), F.col("current_value").alias("v")),
                    F.struct((F.col("fiscal_year") - 1).alias("y"), F.col("prior_value").alias("v")))
    out = dated.select("raw_id", "line_no", "company_id", "metric_name", F.explode(years).alias("_p"))
    return out.select("raw_id", "line_no", "company_id", F.col("_p.y").cast("int").alias("fiscal_year"),
                      F.lit("FY").alias("fiscal_period"), "metric_name", F.col("_p.v").alias("metric_value"),
                      F.lit("USD_thousands").alias("unit"), F.lit(schemas.DEFAULT_CURRENCY).alias("currency"),
                      F.lit("pdf_table").alias("extraction_method"))


WORD_PATTERN = r"[\p{L}\p{N}_]+"


def ascii_words(docs: DataFrame, *keep: str, text: str = "body") -> DataFrame:
    """Lower-cased all-ASCII-letter word tokens, one row per occurrence, with the ``keep`` columns."""
    w = exprs.explode_rows(docs, keep, F.regexp_extract_all(F.col(text), F.lit(WORD_PATTERN), 0), "_p", "_w")
    return w.where(F.col("_w").rlike(schemas.REPAIRABLE_TOKEN)).select(*keep, F.lower("_w").alias("word"))


def infer_corrections(filings: DataFrame, ligatures=schemas.LIGATURES) -> DataFrame:
    """Propose repairs for PDF words that the HTML filings don't have: a word of these that
    loses one ligature to give the damaged word, if there is exactly one.

    Known words are indexed under every form that the loss of a ligature leaves, so unknown
    words aren't tried with each ligature in each place.  All forms meet in one aggregate, and
    the text is read once."""
    html = F.col("source_type") == "sec_10k_htm"
    docs = filings.where(F.col("body").isNotNull() & (html | F.col("source_type").endswith("pdf")))
    words = ascii_words(docs.select("body", html.alias("known")), "known").groupBy("word").agg(
        F.max("known").alias("known"), F.count_if(~F.col("known")).alias("n"))
    w, none = F.col("word"), F.lit(None).cast("string")
    without = lambda lig: lambda i: F.when(w.substr(i, F.lit(len(lig))) == lig,
                                           F.concat(w.substr(F.lit(1), i - 1), w.substr(i + len(lig), F.length(w))))
    places = F.sequence(F.lit(1), F.length(w))
    losses = F.array_distinct(F.array_compact(F.concat(*[F.transform(places, without(lig)) for lig in ligatures])))
    lossy = F.col("known") & w.rlike("|".join(ligatures))
    damaged = F.transform(losses, lambda form: F.struct(form.alias("form"), w.alias("repaired"), F.lit(0).cast("bigint").alias("n"),
                                                       F.lit(False).alias("known")))
    own = F.array(F.struct(w.alias("form"), none.alias("repaired"), "n", "known"))
    forms = exprs.explode_rows(words, [], F.when(lossy, F.concat(own, damaged)).otherwise(own), "_p", "_f").select("_f.*")
    met = forms.groupBy("form").agg(F.max("known").alias("known"), F.sum("n").alias("n_occurrences"),
                                    F.min("repaired").alias("repaired"), F.max("repaired").alias("other"))
    return met.where("not known and n_occurrences > 0 and repaired = other").select(
        F.col("form").alias("damaged"), "repaired", "n_occurrences")


def candidate_statement_lines(repaired: DataFrame) -> DataFrame:
    """Every line shaped like a statement row, known label or not: a text
    prefix with no digit, '$' or '(' followed only by amounts, laid out as two
    or four-plus columns."""
    lines = exprs.explode_rows(repaired, ["raw_id", "company_id", "fiscal_year"],
                               F.split("repaired_text", "\n", -1), "_i", "_line")
    t = exprs.strip_ws("_line")
    rows = lines.select("raw_id", "company_id", "fiscal_year", (F.col("_i") + 1).cast("int").alias("line_no"),
                        t.alias("_t"))
    head = F.regexp_extract("_t", r"^[^\d$(\-]*", 0)
    rows = (rows.withColumn("label", exprs.strip_ws(head))
            .withColumn("rest", F.col("_t").substr(F.length(head) + 1, F.lit(1 << 30))))
    rows = rows.where(F.col("label").rlike("[A-Za-z]") & (F.length("rest") > 0) & ~F.col("rest").rlike("[A-Za-z]"))
    return extract_statement_rows(rows)


def learn_label_aliases(repaired: DataFrame, facts: DataFrame, aliases: DataFrame,
                        min_share: float = 0.5, min_lines: int = 2) -> DataFrame:
    """Which printed labels denote which metrics: a line agrees with a metric
    when its current value equals the issuer's full-year fact for the
    document's year, or its prior value the fact for the year before.  Votes
    are equi-joins on (issuer, year, value), so no line is paired with every
    fact."""
    lines = candidate_statement_lines(repaired).where(F.col("fiscal_year").isNotNull())
    fy = facts.where(F.col("fiscal_period") == "FY").select("company_id", "fiscal_year", "metric_name",
                                                           F.col("metric_value").alias("_v"))
    # Each line probes twice: (its year, current value) and (the year before, prior value).
    probe = F.array(F.struct(F.col("fiscal_year").alias("y"), F.col("current_value").alias("v")),
                    F.struct((F.col("fiscal_year") - 1).alias("y"), F.col("prior_value").alias("v")))
    probes = exprs.explode_rows(lines, ["raw_id", "line_no", "label", "company_id"], probe, "_p", "_q").select(
        "raw_id", "line_no", "label", "company_id", F.col("_q.y").alias("fiscal_year"), F.col("_q.v").alias("_v"))
    matched = probes.join(fy, ["company_id", "fiscal_year", "_v"], "left")
    # One row per line with the metrics it agrees with, then one null-metric
    # row per line (the line count) and one per agreeing metric, counted per
    # (label, metric).  Both counts come out of this one chain, so the text is
    # repaired and split once, and a label's group holds one row per metric.
    per_line = matched.groupBy("raw_id", "line_no", "label").agg(F.collect_set("metric_name").alias("_m"))
    marked = exprs.explode_rows(per_line, ["label"], F.concat(F.array(F.lit(None).cast("string")), "_m"),
                                "_p", "metric_name")
    counts = marked.groupBy("label", "metric_name").agg(F.count(F.lit(1)).alias("_n"))
    per_label = counts.groupBy("label").agg(
        F.max(F.when(F.col("metric_name").isNull(), F.col("_n"))).alias("n_lines"),
        F.collect_list(F.when(F.col("metric_name").isNotNull(),
                              F.struct("metric_name", F.col("_n").alias("n_agreeing")))).alias("_a"))
    agree = exprs.explode_rows(per_label, ["label", "n_lines"], "_a", "_p", "_x").select(
        "label", "n_lines", "_x.metric_name", "_x.n_agreeing")
    known = aliases.select("label", F.col("metric_name").alias("known_metric"))
    out = (agree.join(known, "label", "left")
           .withColumn("share", F.col("n_agreeing") / F.col("n_lines")))
    return out.select("label", "metric_name", "n_lines", "n_agreeing", "share", "known_metric",
                      ((F.col("share") >= min_share) & (F.col("n_agreeing") >= min_lines)).alias("proposed"),
                      F.col("known_metric").isNull().alias("is_new_label"))


def learned_labels(learned: DataFrame, aliases: DataFrame) -> DataFrame:
    """The label table with proposed new labels after the present ones, longest first.  A label that
    is proposed for several metrics denotes the one that most lines agree with."""
    best = F.max(F.struct("n_agreeing", F.col("metric_name"))).alias("best")
    new = learned.where("proposed and is_new_label").groupBy("label").agg(best).select("label", F.col("best.metric_name").alias("metric_name"))
    rows = sorted(setting_rows(new), key=lambda r: (-len(r["label"]), r["label"].encode()))
    last = max((r["position"] for r in setting_rows(aliases.select("position"))), default=0)
    added = [(last + k, r["label"], r["metric_name"]) for k, r in enumerate(rows, 1)]
    return aliases.select(F.col("position").cast("int"), "label", "metric_name").unionByName(
        aliases.sparkSession.createDataFrame(added, "position INT, label STRING, metric_name STRING"))


def compare_amended_filings(figures: DataFrame, documents: DataFrame) -> DataFrame:
    """Figures that a new text of a filing changed.  ``figures`` are its statement rows with metric
    names, ``documents`` all first-seen texts that have any.  An address has one row per new text, so
    the windows over it stay small."""
    version = Window.partitionBy("company_id", "source_url").orderBy("retrieved_at", "raw_id")
    pairs = documents.select("raw_id", "company_id", "source_url", F.lag("raw_id").over(version).alias("previous_raw_id")).where(
        "previous_raw_id is not null")
    first = figures.groupBy("raw_id", "metric_name").agg(F.min(F.struct("line_no", "current_value", "prior_value")).alias("f"))
    years = F.array(F.struct(F.lit("current").alias("column_year"), F.col("f.current_value").alias("value")),
                    F.struct(F.lit("prior").alias("column_year"), F.col("f.prior_value").alias("value")))
    values = first.select("raw_id", "metric_name", F.explode(years).alias("y")).select("raw_id", "metric_name", "y.*")
    new = pairs.join(values, "raw_id").withColumn("is_new", F.lit(True))
    old = pairs.join(values.withColumnRenamed("raw_id", "previous_raw_id"), "previous_raw_id").withColumn("is_new", F.lit(False))
    side = lambda is_new: F.max(F.when(F.col("is_new") == is_new, F.struct("value")))
    both = new.unionByName(old).groupBy("raw_id", "metric_name", "column_year", "company_id", "source_url", "previous_raw_id").agg(
        side(False).alias("old"), side(True).alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "raw_id", "metric_name", "column_year", "company_id", "source_url", "previous_raw_id", F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"), exprs.pct_difference("old.value", "new.value").alias("pct_difference"))


def compare_rebuilt(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Full-year figures read from the documents again, against the stored ones of the same methods."""
    key = ["company_id", "fiscal_year", "metric_name", "extraction_method"]
    first = rebuilt.groupBy(*key).agg(F.min(F.struct("raw_id", "line_no", "metric_value")).alias("new")).select(
        *key, F.col("new.metric_value").alias("rebuilt_value"), F.col("new.raw_id").alias("rebuilt_raw_id"))
    old = stored.where((F.col("fiscal_period") == "FY") & F.col("extraction_method").isin("xbrl_api", "pdf_table")).select(
        *key, F.col("metric_value").alias("stored_value"), F.col("raw_id").alias("stored_raw_id"))
    change = (F.when(F.col("stored_value").isNull(), "added").when(F.col("rebuilt_value").isNull(), "missing")
              .when(F.col("stored_value") == F.col("rebuilt_value"), "same").otherwise("changed"))
    return first.join(old, key, "full").select(*key, "stored_value", "rebuilt_value", "stored_raw_id", "rebuilt_raw_id", change.alias("change"))
