"""Personal data in texts: labelers vote, their reliability is estimated, and a classifier learns from both.

Everything runs as DataFrame functions.  Patterns find candidate spans.  Those
of known forms are always reported.  For each other one, three labelers look at its form, at lists of known names and
placeholders, and at the words before it, and vote for or against it.
Expectation-maximisation over the votes gives each labeler's reliability and
each candidate's probability, from which a naive Bayes classifier learns what
spans of personal data look like.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sarraf.plans import tables

GIVEN_NAMES = ("James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard Susan Joseph "
               "Jessica Thomas Sarah Charles Karen Hans Ursula Peter Claudia Pierre Marie Jean Nathalie Carlos Carmen Juan "
               "Lucia").split()
#: Forms that are always reported, in the order in which they are listed.  Possessive quantifiers and the look-behind keep
#: long runs of one kind of character linear.
KNOWN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TITLES = "name|mr|mrs|ms|dr|call|contact|email|mail|dear"
TECHNICAL = "version|release|build|isbn|order|invoice|part|model|figure|localhost|example|saint|st"
NOT_NAMES = f"{TITLES}|{TECHNICAL}|the|this|that|a|an|in|on|at|for|from|with|and|but|or|if|when|my|our|your|please"
#: Forms that are reported when the classifier takes them for personal data.
POSSIBLE = {
    "local_phone": r"(?<![0-9+.-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    # Two capitalised words; words that stand before names or numbers are not part of one.
    "name": rf"(?<!\p{{L}})(?!(?i:{NOT_NAMES})\x20)\p{{Lu}}\p{{Ll}}++\x20\p{{Lu}}\p{{Ll}}++(?!\p{{L}})",
}
KINDS = [*KNOWN, *POSSIBLE]
PERSONAL_CUES = r"(?i)\b(?:name|mr|mrs|ms|dr|call|phone|tel|mobile|fax|contact|mail|email|ssn|card|visa|address|from|dear)\b"
TECHNICAL_CUES = rf"(?i)\b(?:{TECHNICAL})\b"
#: A word that stands right before a name.
NAME_CUE = rf"(?i)\b(?:{TITLES})\b[\s:.,]*$"
PLACEHOLDERS = r"(?i)example|noreply|no-reply|localhost|^0\.0\.0\.0$|^127\.|^192\.168\.|^10\.|555-01|^000|^123-45-6789$"
#: Characters before a span that labelers see.
CONTEXT = 40
WORD_BUCKETS = 4096


def _luhn(digits: F.Column) -> F.Column:
    def add(total: F.Column, i: F.Column) -> F.Column:
        digit = F.substring(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: F.Column, value: F.Column) -> F.Column:
    """Whether a match of its kind's pattern passes the other checks of that kind."""
    n = F.length(F.regexp_replace(value, "[^0-9]", ""))
    # A card's 19 digits and their separators have at most 37 characters; runs of digits can be much longer.
    card = F.regexp_replace(F.left(value, F.lit(40)), "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", n.between(13, 19) & _luhn(card))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _matches(text: F.Column, kind: str, pattern: str) -> F.Column:
    """All matches in order, each with the length of the text since the one before and the end of that text."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(values, gaps, lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before")))
    # The last gap has no match after it.
    pairs = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), pairs.alias("matches")))


def _candidates(found: DataFrame) -> DataFrame:
    """Valid spans (row, kind, start, end, value, before); possible ones only where no known one lies."""
    one = found.select("row", F.explode("found").alias("of_kind")).select(
        "row", "of_kind.kind", F.posexplode("of_kind.matches").alias("at", "match")).select("row", "kind", "at", "match.*")
    through = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(through)
    spans = one.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    spans = spans.filter(_valid(F.col("kind"), F.col("value"))).withColumn("known", F.col("kind").isin(*KNOWN))
    # Known spans are sorted by start, so the greatest end so far and the least start from here on tell of an overlap.
    known_end, known_start = F.when(F.col("known"), F.col("end")), F.when(F.col("known"), F.col("start"))
    order = Window.partitionBy("row").orderBy("start", F.desc("known"))
    free = (F.coalesce(F.max(known_end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(known_start).over(order.rowsBetween(1, Window.unboundedFollowing)), F.col("end")) >= F.col("end"))
    return spans.withColumn("free", free).filter("known or free").select(
        "row", "kind", "known", "start", "end", "value", "before")


def _votes() -> dict[str, F.Column]:
    """The labelers: 2 votes for, 0 against, 1 abstains."""
    value, before = F.col("value"), F.col("before")
    strict = (F.when(F.col("kind") == "email", value.rlike(r"\.[A-Za-z]{2,}$")).when(F.col("kind") == "phone", value.rlike(r"[\x20(-]"))
              .when(F.col("kind") == "id_number", ~value.rlike(r"^(?:000|666|9)|-00-|0000$")).otherwise(True))
    is_name = F.col("kind") == "name"
    introduced = F.when(is_name, before.rlike(NAME_CUE)).otherwise(before.rlike(PERSONAL_CUES))
    return {
        # Many things are written like names, and right after a technical word it is the name of a thing.
        "form": F.when(is_name, F.when(before.rlike(rf"{TECHNICAL_CUES}\s*$"), 0).otherwise(1)).when(strict, 2).otherwise(0),
        "gazetteer": F.when(value.rlike(PLACEHOLDERS), 0).when(value.rlike(rf"\b(?:{'|'.join(GIVEN_NAMES)})\b"), 2).otherwise(1),
        "context": F.when(before.rlike(TECHNICAL_CUES), 0).when(introduced, 2).otherwise(1),
    }


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each pattern of votes (0, 1, 2), by expectation-maximisation.

    ``counts`` has how often each pattern occurs.  Each labeler has a chance of
    being right when it votes, at least one half; abstaining tells nothing, as
    it depends on the kind of span.  The start takes votes to be mostly right,
    and both truths stay equally likely before the votes: else a labeler that
    nearly always votes for would outvote the others.
    """
    right = [0.8] * len(next(iter(counts), ()))
    probable: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = sum((v - 1) * math.log(r / (1 - r)) for v, r in zip(votes, right))
            probable[votes] = 1 / (1 + math.exp(-odds))
        for i in range(len(right)):
            voted = {votes: n for votes, n in counts.items() if votes[i] != 1}
            agreed = sum(n * (probable[votes] if votes[i] == 2 else 1 - probable[votes]) for votes, n in voted.items())
            right[i] = max(0.5, (agreed + 4) / (sum(voted.values()) + 5))
    return probable


def _classified(spans: DataFrame) -> DataFrame:
    """Add ``odds``: the classifier's log odds that a span of a possible kind is personal data, null for known ones.

    ``agreed`` tells where labelers vote for the span and none against it.
    """
    labelers = _votes()
    found = tables.stage(spans.withColumns(labelers), "personal_data_votes")
    # Known spans are reported anyway; learning from them would tie the others to how many of them there are.
    # Where no labeler votes for a span, nothing speaks for it.
    voted = found.filter(~F.col("known") & (F.greatest(*labelers) == 2))
    # At most 27 patterns of votes.
    counts = {tuple(r[n] for n in labelers): r["count"] for r in voted.groupBy(*labelers).count().collect()}
    probable = estimate_reliability(counts)
    share = F.coalesce(*[F.when(F.array(*labelers) == F.array(*map(F.lit, votes)), p) for votes, p in probable.items()], F.lit(0.5))
    last_word = F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1))
    features = F.array(F.concat(F.lit("kind "), "kind"), F.concat(F.lit("word "), F.pmod(F.hash(last_word), F.lit(WORD_BUCKETS))),
                       *[F.concat(F.lit(f"{n} "), n) for n in labelers])
    described = voted.select("row", "kind", "start", share.alias("share"), F.explode(features).alias("feature"))
    learned = described.groupBy("feature").agg(F.sum("share").alias("yes"), F.sum(1 - F.col("share")).alias("no"))
    yes = sum(n * probable[votes] for votes, n in counts.items())
    prior = (yes + 1) / (sum(counts.values()) + 2)
    prior_odds = math.log(prior / (1 - prior))
    # One more occurrence of each feature is split like all spans, so a rare feature tells little, for neither side.
    weight = F.log((F.col("yes") + prior) / (F.col("no") + (1 - prior))) - prior_odds
    odds = (described.join(learned.select("feature", weight.alias("weight")), "feature").groupBy("row", "kind", "start")
            .agg((F.sum("weight") + prior_odds).alias("odds")))
    agreed = (F.greatest(*labelers) == 2) & (F.least(*labelers) > 0)
    return found.join(odds, ["row", "kind", "start"], "left").withColumn("agreed", agreed)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row: doc_id and ``spans``, an array of (rank, start, kind, end, known, odds) by kind, then start.

    Spans of the known kinds are all there; of the possible kinds, those that
    labelers agree on, and of the disputed ones those that the classifier
    finds likelier than not.  ``odds`` is null for known kinds.
    ``start`` and ``end`` count code
    points.  A null text has no spans; repeated rows each give a row.
    """
    text = F.coalesce("text", F.lit(""))
    by_kind = F.array_compact(F.array(*[_matches(text, k, p) for k, p in {**KNOWN, **POSSIBLE}.items()]))
    found = tables.stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", by_kind.alias("found")),
                         "personal_data")
    spans = _classified(_candidates(found)).filter("known or agreed or odds > 0")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    by_row = spans.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct(rank.alias("rank"), "start", "kind", "end", "known", "odds"))).alias("spans"))
    return found.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _count(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(found: DataFrame) -> DataFrame:
    """Counts of the known kinds, a hash of their spans, and all spans as text ``kind:start:end,...``."""
    known = F.filter("spans", lambda s: s["known"])
    return found.select("doc_id", *map(_count, KNOWN), F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
