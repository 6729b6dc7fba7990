"""Personal data in whole texts: known forms, and terms that give them away.

Known forms are e-mail addresses, IPv4 addresses, payment card numbers and
phone numbers.  Masking them is not enough where a word beside them tells the
reader who is meant, so corpus co-occurrence is used as well: a term ``t``
discloses an entity ``e`` when the pointwise mutual information of the two
reaches ``DISCLOSURE`` of the information content of ``e``,

    log(p(e, t) / (p(e) p(t)))  >=  DISCLOSURE * -log p(e).

At 1 the term always comes with the entity; at 0 they are independent.  All
probabilities are shares of the distinct texts, so copies change none.  Known
forms are generalised to their kind, disclosing terms are removed wherever they
stand, also far from the entity and in texts without it.

Everything here is Spark SQL.  A match's place follows from the lengths of the
matches and of the gaps between them, as ``split`` and ``regexp_extract_all``
see the same matches.  Only counts and short contexts are shuffled, not texts.

Patterns are written so that a long run of letters or digits is tried once:
a match starts where its run starts or where the match before it ended, and
repetitions never give back what they took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.frames import settled

EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")
WORD = r"[\p{L}\p{N}]{3,}+"

#: Code points on either side of an entity in which terms are looked for.
CONTEXT = 48
DISCLOSURE = 0.9
#: Different contexts in which a term must stand beside an entity before it counts as evidence.
MIN_CONTEXTS = 3
#: Matches whose places are added up from a common start.
GROUP = 64
#: Code points of the parts in which a text is looked up, as finding a place in a text takes time up to there.
PART = 4096
#: Hash buckets by which most words are passed over before words are joined with terms.
BUCKETS = 1 << 16


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def match_spans(text: Column, pattern: str | Column) -> Column:
    """The matches of ``pattern`` as array<struct<start, end, value>>; offsets count code points."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")
    none = F.expr("CAST(array() AS array<struct<start: bigint, end: bigint, value: string>>)")

    def group_starts(steps: Column) -> Column:
        """What the steps before every ``GROUP``-th one add up to."""
        add = lambda starts, i: F.concat(starts, F.array(F.element_at(starts, -1) + _sum(F.slice(steps, i + 1, GROUP))))
        return F.aggregate(F.sequence(F.lit(0), F.size(steps), F.lit(GROUP)), F.array(F.lit(0).cast("long")), add)

    def spans(m: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            group = F.floor(i / GROUP).cast("int")
            end = F.get(m["starts"], group) + _sum(F.slice(m["steps"], group * GROUP + 1, i % GROUP + 1))
            return _once(end, lambda end: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

        return F.transform(m["found"], span)

    # A step leads over a gap and the match after it.
    steps = lambda m: F.transform(m["found"], lambda value, i: (F.length(value) + F.length(F.get(m["gaps"], i))).cast("long"))
    matches = F.struct(found, F.split(text, pattern, -1).alias("gaps"))
    placed = _once(matches, lambda m: _once(
        F.struct(m["found"].alias("found"), steps(m).alias("steps")), lambda m: _once(
            F.struct(m["found"].alias("found"), m["steps"].alias("steps"), group_starts(m["steps"]).alias("starts")), spans)))
    return F.when(F.regexp_like(text, pattern), placed).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True where the digits of ``value`` pass the Luhn check."""
    digits = F.split(F.reverse(_digits(value)), "")

    def weighed(digit: Column, i: Column) -> Column:
        n = F.when(digit == "", 0).otherwise(F.ascii(digit) - 48)
        return F.when(i % 2 == 0, n).otherwise(n * 2 - F.when(n > 4, 9).otherwise(0))

    return F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def _known(text: Column) -> Column:
    """Known forms as array<struct<start, kind, end, value>>, by start and then kind."""
    octet = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    rules = (
        (EMAIL, None),
        (IP, lambda v: F.regexp_like(v, F.lit(rf"^{octet}\.{octet}\.{octet}\.{octet}$"))),
        (CARD, lambda v: F.length(_digits(v)).between(12, 19) & _luhn(v)),
        (PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
    )
    return F.array_sort(F.concat(*[_of_kind(text, kind, *rule) for kind, rule in enumerate(rules)]))


def _of_kind(text: Column, kind: int, pattern: str, holds) -> Column:
    spans = match_spans(text, pattern)
    if holds is not None:
        spans = F.filter(spans, lambda s: holds(s["value"]))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _contexts(found: DataFrame) -> DataFrame:
    """A row per term beside an entity: key, entity, context (digest), term."""
    beside = found.select("key", F.explode("beside").alias("b"))
    terms = F.concat(*[F.regexp_extract_all(F.lower(side), F.lit(WORD), F.lit(0)) for side in ("b.before", "b.after")])
    return beside.select(
        "key", F.col("b.entity").alias("entity"), F.xxhash64("b.before", "b.after").alias("context"),
        F.explode(F.array_distinct(terms)).alias("term"),
    )


def _may_be_in(terms: DataFrame):
    """A test that holds for every word of ``terms`` (term) and for few others; None if there are no terms."""
    bucket = lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")
    filled = bytearray(BUCKETS)
    for (i,) in terms.select(bucket(F.col("term"))).distinct().collect():  # BUCKETS rows at most
        filled[i] = 1
    return (lambda word: F.substring(F.lit(filled), bucket(word) + 1, 1) == F.lit(bytearray([1]))) if any(filled) else None


def _discloses(texts: int) -> Column:
    """Whether a term found in ``with_term`` of ``texts`` texts, ``both`` times with the entity, gives it away."""
    shared = F.log(F.col("both") * F.lit(texts) / (F.col("with_entity") * F.col("with_term")))
    return shared >= DISCLOSURE * F.log(F.lit(texts) / F.col("with_entity"))


def _disclosing(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Spans of disclosing terms by text: key, terms (array of spans)."""
    contexts = settled(_contexts(found), "personal-data")
    pairs = settled(contexts.groupBy("entity", "term").agg(
        F.countDistinct("context").alias("contexts"), F.countDistinct("key").alias("both")
    ).where(F.col("contexts") >= MIN_CONTEXTS), "personal-data")
    entities = contexts.groupBy("entity").agg(F.countDistinct("key").alias("with_entity"))
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    total = texts.where(F.col("text").isNotNull()).select(digest.alias("digest")).distinct().count()
    # The texts that hold a term beside any entity are a part of those that hold it.  A pair that
    # is too weak even by them is left out before the words of all texts are gone through.
    beside = contexts.groupBy("term").agg(F.countDistinct("key").alias("with_term"))
    pairs = pairs.join(entities, "entity").join(beside, "term").where(_discloses(total)).drop("with_term")
    pairs = settled(pairs, "personal-data")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    rated_term = _may_be_in(pairs) or (lambda word: F.lit(False))
    counts = texts.where(F.col("text").isNotNull()).select(digest.alias("digest"), F.explode(F.filter(words, rated_term)).alias("term"))
    counts = counts.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    telling = pairs.join(counts, "term").where(_discloses(total)).select("term")
    return _places(texts, settled(telling.distinct(), "personal-data"))


def _places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the words of ``terms`` (term) stand in all texts: key, terms (array of spans)."""
    telling = _may_be_in(terms) or (lambda word: F.lit(False))
    words = F.array_distinct(F.split("text", r"[^\p{L}\p{N}]+"))
    words = F.filter(words, lambda word: (F.length(word) > 0) & telling(F.lower(word)))
    hits = texts.select("text", words.alias("words")).where(F.size("words") > 0)
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    hits = hits.select("text", pattern.alias("pattern"))
    hits = hits.select(F.md5(F.col("text").cast("binary")).alias("key"), F.explode(match_spans(F.col("text"), F.col("pattern"))).alias("s"))
    hits = hits.select("key", F.lower("s.value").alias("term"), "s.start", "s.end").join(terms, "term")
    span = F.struct("start", F.lit(4).alias("kind"), "end", F.lit("").alias("value"))
    return hits.groupBy("key").agg(F.collect_set(span).alias("terms"))


def _beside(text: Column, spans: Column) -> Column:
    """Each entity with what stands before and after it, cut at its neighbours' ends and at word ends."""
    starts = F.sequence(F.lit(0), F.length(text), F.lit(PART))
    parts = F.transform(starts, lambda at: F.substring(text, at + 1, F.lit(PART + CONTEXT)))

    def cut_out(parts: Column, at: Column, length: Column) -> Column:
        """``length`` code points, at most ``CONTEXT``, from ``at`` on."""
        return F.substring(F.get(parts, F.floor(at / PART).cast("int")), (at % PART + 1).cast("int"), length.cast("int"))

    def one(parts: Column, length: Column, s: Column, i: Column) -> Column:
        low = F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["end"])
        high = F.coalesce(F.get(spans, i + 1)["start"], length)
        a = F.greatest(low, s["start"] - CONTEXT)
        before = cut_out(parts, a, F.greatest(F.lit(0), s["start"] - a))
        cut = F.when(a > low, F.length(F.regexp_extract(before, r"^[\p{L}\p{N}]*", 0))).otherwise(0)
        after = cut_out(parts, s["end"], F.greatest(F.lit(0), F.least(high - s["end"], F.lit(CONTEXT))))
        after = F.when(s["end"] + CONTEXT < high, F.regexp_replace(after, r"[\p{L}\p{N}]+$", "")).otherwise(after)
        return F.struct(
            F.lower(s["value"]).alias("entity"), F.substring(before, cut + 1, F.length(before)).alias("before"), after.alias("after"),
        )

    whole = F.array(F.struct(parts.alias("parts"), F.length(text).cast("long").alias("length")))  # computed once a text
    return F.get(F.transform(whole, lambda w: F.transform(spans, lambda s, i: one(w["parts"], w["length"], s, i))), F.lit(0))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the personal data found.

    Returns doc_id, key (digest of the text, NULL for a NULL text), the count of each known form, the digest of the known
    spans, and ``spans``: every span as kind:start:end, by start and then
    kind.  NULL and empty texts have none; repeated rows give repeated rows.
    """
    texts = docs.select("doc_id", "text")
    found = texts.select("doc_id", "text", _known(F.coalesce("text", F.lit(""))).alias("known"))
    found = found.select(
        "doc_id", "known", F.md5(F.col("text").cast("binary")).alias("key"),
        F.when(F.size("known") > 0, _beside(F.col("text"), F.col("known"))).alias("beside"),
    )
    found = settled(found, "personal-data")
    telling = _disclosing(texts, found.where(F.size("known") > 0))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    # A term within a known form is covered by it.
    apart = F.filter("terms", lambda t: ~F.exists("known", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    all_spans = F.array_sort(F.concat("known", F.coalesce(apart, F.slice("known", 1, 0))))
    return found.join(telling, "key", "left").select(
        "doc_id", "key", count(0).alias("n_email"), count(1).alias("n_ip"), count(2).alias("n_card"),
        count(3).alias("n_phone"), F.sha2(_joined(F.col("known")), 256).alias("base_sha256"), _joined(all_spans).alias("spans"),
    )


def _without(text: Column, spans: Column) -> Column:
    """``text`` with ``spans`` (kind:start:end, by start) masked, ``GROUP`` of them at a time."""
    labels = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": ""}
    label = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])

    def parsed(span: Column) -> Column:
        return _once(F.split(span, ":"), lambda part: F.struct(
            label[F.get(part, F.lit(0))].alias("label"), F.get(part, F.lit(1)).cast("int").alias("start"),
            F.get(part, F.lit(2)).cast("int").alias("end")))

    def last(ends: Column) -> Column:
        return F.coalesce(F.array_max(ends), F.lit(0))

    def group(m: Column, i: Column) -> Column:
        begin, stop = last(F.slice(m["ends"], F.lit(1), i)), last(F.slice(m["ends"], F.lit(1), i + GROUP))
        bounds = F.struct(begin.alias("begin"), stop.alias("stop"))
        part = _once(bounds, lambda x: F.struct(
            x["begin"].alias("begin"), F.substring(text, x["begin"] + 1, x["stop"] - x["begin"]).alias("text")))
        return _once(part, lambda part: filled(part, F.slice(m["spans"], i + 1, GROUP)))

    def filled(part: Column, spans: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            gap = F.substring(part["text"], state["at"] - part["begin"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
            return F.struct(
                F.greatest(state["at"], s["end"]).alias("at"),
                F.concat(state["out"], gap, F.when(s["end"] > state["at"], s["label"]).otherwise("")).alias("out"),
            )

        return F.aggregate(spans, F.struct(part["begin"].alias("at"), F.lit("").alias("out")), step, lambda state: state["out"])

    def whole(m: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), F.size(m["spans"]) - 1, F.lit(GROUP)), lambda i: group(m, i))
        return F.concat(F.array_join(groups, ""), F.substring(text, last(m["ends"]) + 1, F.length(text)))

    return _once(F.transform(spans, parsed), lambda spans: _once(
        F.struct(spans.alias("spans"), F.transform(spans, lambda s: s["end"]).alias("ends")), whole))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; other columns, but for ``n_chars``, are unchanged.

    Known forms become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, and
    disclosing terms are removed.  Where spans overlap, the later one only
    covers what is left of it.  ``n_chars``, if there is one, is counted anew.
    """
    spans = personal_data(docs).where(F.col("spans") != "").select("key", "spans").dropDuplicates(["key"])
    keyed = docs.withColumn("_key", F.md5(F.col("text").cast("binary")))
    joined = keyed.join(spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left")
    text = _without(F.col("text"), F.split("_spans", ","))
    out = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(*docs.columns)
