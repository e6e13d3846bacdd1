"""Personal data, and the words that give it away.

Addresses and numbers are found by their form.  Taking them out is not enough
where other words reveal them: a name that occurs only in texts with one phone
number says which number was removed, wherever in the text it stands.  How
much a term discloses is estimated from the corpus: the pointwise mutual
information of the term and the protected value, as a share of the value's own
information.  Terms above the upper threshold are removed, those above the
lower one are generalised.

Many values occur in one text only, so evidence is also pooled over a value's
group: the domain of an address, the network of an IP address, the issuer of a
card, the exchange of a phone number.  A term that gives away a group narrows
the value down without naming it, and is generalised.

Each term of a text is held against each value in it, however far apart they
stand.  Terms too rare or too common to disclose any value that occurs in
several texts are known from their counts alone, so they form no pairs.
Everything is counted in distinct texts, and a pair of term and value needs
several distinct surroundings, so copies of a passage prove nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.llm import spans as sp
from mapduel.llm.expressions import free_names, row_key
from mapduel.session import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "reveals", "hints")
REMOVE, GENERALISE = 0.85, 0.7
MIN_CONTEXTS = 3
# Joint information in all shared texts, as a multiple of that of one text; less can be chance.
EVIDENCE = 2.0
# Repeated texts whose keys are sent to every task; with more of them all texts are shuffled.
FEW = 1_000_000
# Characters on either side of a value that tell its surroundings from copies.
NEARBY = 80

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{2,}")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ sign so that long words cost no more than short ones."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)
    return found


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def values_in(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data found by their form."""
    found = [("email", *s) for s in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := digits_of(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sp.in_order(found, KINDS)


def entities(kind: str, value: str) -> tuple[str, str]:
    """What a value and its group are called wherever they occur."""
    if kind == "email":
        return value.lower(), value[value.rindex("@") :].lower()
    if kind == "ip":
        return value, value[: value.rindex(".") + 1]
    digits = digits_of(value)
    return digits, digits[:6] if kind == "card" else digits[:-4]


def disclosure_evidence(text: str, found: list[tuple[str, int, int]]) -> tuple[list[dict], list[dict]]:
    """The values of a text and their groups, each with its surroundings, and the terms outside them."""
    if not found:
        return [], []
    terms, ahead, reach = [], 0, 0
    for m in TERM.finditer(text):
        while ahead < len(found) and found[ahead][1] < m.end():
            reach = max(reach, found[ahead][2])
            ahead += 1
        if reach <= m.start():
            terms.append({"term": signed(m[0].lower()), "start": m.start(), "end": m.end()})
    begins, ends = [t["start"] for t in terms], [t["end"] for t in terms]
    values = []
    for kind, start, end in found:
        around = terms[bisect_left(begins, start - NEARBY) : bisect_right(ends, end + NEARBY)]
        context = signed(" ".join(str(t["term"]) for t in around))
        value, group = entities(kind, text[start:end])
        values.append({"entity": signed(f"{kind}:{value}"), "exact": True, "context": context})
        values.append({"entity": signed(f"{kind} group:{group}"), "exact": False, "context": context})
    return values, terms


def signed(text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode()), "big", signed=True)


def scan_values(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(id, row, body, spans, values, terms)`` per row: keys of the row and its text, and what was found in it."""
    value = pa.struct([("entity", pa.int64()), ("exact", pa.bool_()), ("context", pa.int64())])
    term = pa.struct([("term", pa.int64()), *((c, pa.int32()) for c in ("start", "end"))])
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    shape = pa.struct([("spans", pa.list_(span)), ("values", pa.list_(value)), ("terms", pa.list_(term))])

    @F.arrow_udf(
        f"struct<spans:array<{sp.SPAN}>,values:array<struct<entity:long,exact:boolean,context:long>>,"
        "terms:array<struct<term:long,start:int,end:int>>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            body = t.as_py() or ""
            found = values_in(body)
            values, terms = disclosure_evidence(body, found)
            rows.append({"spans": [{"kind": k, "start": s, "end": e} for k, s, e in found], "values": values, "terms": terms})
        return pa.array(rows, shape)

    return docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("row"), F.xxhash64(text).alias("body"), scan(text).alias("s")).select("id", "row", "body", "s.*")


def distinct_texts(docs: DataFrame, text: str, repeated: DataFrame, few: int = FEW) -> DataFrame:
    """Each text once; texts that are not among the ``repeated`` ones (keys in ``body``) stay in their tasks."""
    texts = docs.select(F.col(text).alias("text"))
    if repeated.count() > few:
        return texts.distinct()
    same = F.xxhash64("text") == F.col("body")
    return texts.join(F.broadcast(repeated), same, "left_anti").unionByName(texts.join(F.broadcast(repeated), same, "left_semi").distinct())


def term_documents(texts: DataFrame) -> DataFrame:
    """``(term, times)``: partial counts of the distinct ``texts`` that hold each term."""

    def counted(batches):
        for batch in batches:
            times: dict[str, int] = {}
            for t in batch.column(0):
                for term in {word.lower() for word in set(TERM.findall(t.as_py() or ""))}:
                    times[term] = times.get(term, 0) + 1
            yield pa.record_batch({"term": pa.array(map(signed, times), pa.int64()), "times": pa.array(times.values(), pa.int64())})

    return texts.mapInArrow(counted, "term long, times long")


def shared_values(values: DataFrame, texts: int) -> DataFrame:
    """``values`` found in several texts and surroundings, with their ``holders``, information and ``most``.

    ``holders`` is the number of texts with the value, and ``most`` that of the
    texts a term can be in and still give it away.  ``texts`` is the number of
    distinct texts.
    """
    total = F.lit(float(max(texts, 2)))
    entities = (
        values.groupBy("entity").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("body").alias("holders"))
        .where((F.col("contexts") >= MIN_CONTEXTS) & (F.col("holders") > EVIDENCE))
        .select("entity", "holders", F.log(total / F.least("holders", total / 2)).alias("own"))
        # a term in ``most`` texts, among them all holders, has just enough joint information; the rest is for rounding
        .withColumn("most", total * F.exp(-GENERALISE * F.col("own")) * (1 + 1e-9))
    )
    return values.distinct().join(entities, "entity")


def disclosing_terms(terms: DataFrame, known: DataFrame, documents: DataFrame, texts: int) -> DataFrame:
    """``(entity, term, kind)`` of the terms that give one of the ``known`` shared values away.

    ``documents`` holds ``(term, times)``, partial counts of the ``texts`` distinct texts with each term.
    """
    total = F.lit(float(max(texts, 2)))
    most = known.agg(F.max("most")).first()[0] or 0.0
    documents = materialize(
        documents.groupBy("term").agg(F.sum("times").alias("documents")).where((F.col("documents") > EVIDENCE) & (F.col("documents") <= most)),
        "shared-terms",
    )
    held = terms.join(documents, "term").groupBy("body").agg(F.collect_set(F.struct("term", "documents")).alias("held"))
    shared = F.log(total * F.col("together") / (F.col("holders") * F.col("documents")))
    return (
        known.join(held, "body").select("body", "entity", "exact", "holders", "own", "most", "context", F.inline("held")).where(F.col("documents") <= F.col("most"))
        .groupBy("entity", "exact", "holders", "own", "term", "documents").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("body").alias("together"))
        # near copies of one text share most of their surroundings
        .where((F.col("contexts") >= MIN_CONTEXTS) & (2 * F.col("contexts") >= F.col("together")))
        .withColumn("share", shared / F.col("own"))
        .where((F.col("share") >= GENERALISE) & (F.col("together") * shared >= EVIDENCE * F.log(total)))
        .select("entity", "term", F.when(F.col("exact") & (F.col("share") >= REMOVE), "reveals").otherwise("hints").alias("kind"))
    )


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id, row, spans``, the spans in order.

    Kinds are ``email``, ``ip``, ``card`` and ``phone`` by form, ``reveals``
    for terms to remove and ``hints`` for terms to generalise.  A null or
    empty text has none.  ``row`` is the content key of the row (``row_key``
    of id and text), shared by repeated rows.
    """
    docs = docs.select(doc_id, text)
    scanned = materialize(scan_values(docs, doc_id, text), "personal-data")
    copies = materialize(scanned.groupBy("body").count(), "text-copies")
    texts, repeated = copies.count(), copies.where(F.col("count") > 1).select("body")
    values, terms = scanned.select("body", F.inline("values")), scanned.select("body", F.inline("terms"))
    known = materialize(shared_values(values, texts), "shared-values")
    disclosing = materialize(disclosing_terms(terms, known, term_documents(distinct_texts(docs, text, repeated)), texts), "disclosing-terms")
    added = (
        terms.join(disclosing.select("term").distinct(), "term").groupBy("body", "term").agg(F.collect_set(F.struct("start", "end")).alias("places"))
        .join(known.select("body", "entity").distinct(), "body").join(disclosing, ["entity", "term"])
        # a term is removed if any value in the text asks for it
        .groupBy("body", "term", "places").agg(F.max("kind").alias("kind"))
        .select("body", "kind", F.inline("places"))
        .groupBy("body").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
        .withColumnRenamed("body", "key")
    )
    rank = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    both = F.concat("spans", F.coalesce("added", F.array().cast(f"array<{sp.SPAN}>")))
    ordered = F.transform(F.array_sort(F.transform(both, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
                          lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    # Rows without values match nothing; their own keys spread them over the tasks.
    keyed = scanned.select("id", "row", "spans", F.when(F.size("values") > 0, F.col("body")).otherwise(F.col("row")).alias("key"))
    return keyed.join(added, "key", "left").select("id", "row", F.when(F.col("added").isNull(), F.col("spans")).otherwise(ordered).alias("spans"))


def redact(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind; revealing terms go, hints become a general word."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], {"reveals": "", "hints": "[TERM]"}.get(span["kind"], f"[{span['kind'].upper()}]")]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def without_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms taken out of the texts.

    Overlapping spans are replaced as one, by the kind of the first.  Null
    texts stay null; all other columns stay as they are.
    """
    row, spans = free_names(docs, 2)
    found = personal_data(docs, doc_id, text).where(F.size("spans") > 0).select(F.col("row").alias(row), F.col("spans").alias(spans)).dropDuplicates([row])

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([redact(t, s) if t and s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return docs.join(found, row_key(doc_id, text) == F.col(row), "left").withColumn(text, cleaned(text, spans)).drop(row, spans)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by form, a digest of those spans and all spans as text."""
    found = F.col("spans")
    return personal_data(docs).select(
        F.col("id").alias("doc_id"),
        *(sp.count_of(found, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sp.digest(found, BASE_KINDS).alias("base_sha256"),
        sp.as_text(found).alias("spans"),
    )
