"""Personal data in texts: mail addresses, IP addresses, card numbers and phone numbers.

Fixed formats find what is written plainly. Loose patterns propose many more
spans, overlapping ones too: addresses spelled out in words, numbers with
unusual separators, numbers next to others. Boosted trees judge the proposals
by their format and surroundings. They learn from the corpus itself: what the
fixed formats find there is also shown to them in other spellings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.session import scratch_path, ship_package

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

PRECISION = 0.98  # of proposals at or above the threshold, among examples that the trees have not seen
AROUND = 48  # characters kept on each side of a find for learning
LEVELS = 10_000  # scores are compared with thresholds in steps of one part in so many

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, end, kind


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans in one of the fixed formats, by start and kind; spans of one kind never overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((at - local, done, EMAIL))
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split(".")):
            found.append((m.start(), m.end(), IP))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := digits_of(m.group())) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), CARD))
    for m in _PHONE.finditer(text):
        if 9 <= len(digits_of(m.group())) <= 15:
            found.append((m.start(), m.end(), PHONE))
    return sorted(found, key=lambda s: (s[0], s[2]))


_AT = re.compile(r"@|(?<![A-Za-z])(?:at|AT|At)(?![A-Za-z])")
_NAME_BEFORE = re.compile(r"(?:[A-Za-z0-9_%+-]{1,40}(?:\.| ?[\[({<]?(?:dot|DOT)[\])}>]? ?))?[A-Za-z0-9._%+-]{1,40}(?= ?[\[({<]? ?\Z)")
_HOST_AFTER = re.compile(r" ?[\])}>]? ?[A-Za-z0-9-]{1,40}")
_NEXT_LABEL = re.compile(r"(?:\.| ?[\[({<]? ?(?:\.|dot|DOT) ?[\])}>]? ?)[A-Za-z0-9-]{1,40}")
_NUMBERS = re.compile(r"[+(]?[0-9](?:(?:[ ().,:/_\[\]-]{1,3}|)[0-9])++")
_RUN = re.compile(r"[0-9]+")
_DOT_WORD = re.compile(r"(?<![A-Za-z])(?:dot|DOT)(?![A-Za-z])")


def proposed_spans(text: str, plain: list[Span]) -> Iterator[Span]:
    """Spans that may be personal data and don't overlap ``plain`` ones. They may overlap each other.

    Card numbers need a right check digit, IP addresses four numbers up to 255
    with equal signs between them. Phone numbers begin with a plus, a bracket
    or 00, or where a row of numbers begins.
    """
    taken = np.array(sorted(s[:2] for s in plain), dtype=np.int64).reshape(-1, 2)
    reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]

    def free(start: int, end: int) -> bool:
        k = int(np.searchsorted(taken[:, 0], end))
        return k == 0 or reach[k - 1] <= start

    for m in _AT.finditer(text):
        host = _HOST_AFTER.match(text, m.end())
        host = host and _NEXT_LABEL.match(text, host.end())
        name = host and _NAME_BEFORE.search(text[max(0, m.start() - 90):m.start()])
        for _ in range(4 if name else 0):
            if free(start := max(0, m.start() - 90) + name.start(), host.end()):
                yield start, host.end(), EMAIL
            if not (host := _NEXT_LABEL.match(text, host.end())):
                break
    for m in _NUMBERS.finditer(text):
        runs = [r.span() for r in _RUN.finditer(text, m.start(), m.end())]
        for k, (start, _) in enumerate(runs):
            begin = start - 1 if start and text[start - 1] in "+(" else start
            opens = k == 0 or begin < start or text.startswith("00", start)
            digits = ""
            for n, (first, end) in enumerate(runs[k:k + 8], 1):
                digits += text[first:min(end, first + 20)]
                if len(digits) > 19:
                    break
                if len(digits) >= 12 and passes_luhn(digits) and free(begin, end):
                    yield begin, end, CARD
                if opens and 7 <= len(digits) <= 15 and free(begin, end):
                    yield begin, end, PHONE
                if n == 4 and all(e - s < 4 and int(text[s:e]) < 256 for s, e in runs[k:k + 4]) and free(begin, end):
                    gaps = {text[e:s] for (_, e), (s, _) in zip(runs[k:k + 3], runs[k + 1:k + 4], strict=True)}
                    if len(gaps) == 1 and not gaps <= {" ", "-"}:
                        yield begin, end, IP


CUES = {
    EMAIL: ("mail", "contact", "write", "correo", "courriel", "escri"), IP: ("ip", "host", "server", "address", "login"),
    CARD: ("card", "visa", "credit", "tarjeta", "carte", "karte"), PHONE: ("tel", "phone", "call", "fax", "mobile", "llam", "appel", "ruf")}
FEATURES = 26


def _side(c: str) -> int:
    return 0 if not c else 1 if c.isspace() else 2 if c.isalpha() else 3 if c.isdigit() else 4


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposed span, as numbers."""
    start, end, kind = span
    value, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 24]
    runs = _RUN.findall(value)
    digits, sizes = "".join(runs), [len(r) for r in runs] or [0]
    gaps = _RUN.split(value)[1:-1]
    labels = re.findall(r"[A-Za-z]+", value)
    lowered = before.lower()
    return [
        *(float(kind == k) for k in range(4)), len(digits), len(runs), max(sizes), min(sizes),
        float(12 <= len(digits) <= 19 and passes_luhn(digits)), float(len(runs) == 4 and all(len(r) < 4 and int(r) < 256 for r in runs)),
        float(value[0] == "+" or digits[:2] == "00"), float("(" in value), len(set(gaps)), max(map(len, gaps), default=0),
        len(value), len(labels), len(labels[-1]) if labels else 0, value.count("."), len(_DOT_WORD.findall(value)), float("@" in value or "[" in value or "(at" in value),
        _side(text[start - 1:start]), _side(text[end:end + 1]), len(digits_of(before)), len(digits_of(after)),
        float(any(c in lowered for c in CUES[kind])), float(value.count(" ")),
    ]


def spellings(find: str, kind: int, rng: np.random.Generator) -> Iterator[tuple[str, str, bool]]:
    """Other ways to write a plain find, each with the text that follows it, and like-looking values that are none (False)."""
    digits = digits_of(find)
    number = str(rng.integers(10, 10**6))
    if kind == EMAIL:
        name, host = find.split("@")
        for form in (f"{name} at {host.replace('.', ' dot ')}", f"{name} [at] {host}", f"{name}(at){host.replace('.', '(dot)')}", f"{name} @ {host}"):
            yield form, "", True
    elif kind == IP:
        parts = [str(int(p)) for p in find.split(".")]
        for sign in (" . ", "[.]", ", "):
            yield sign.join(parts), "", True
    elif kind == CARD:
        wrong = digits[:-1] + str((int(digits[-1]) + rng.integers(1, 10)) % 10)
        for value, real in ((digits, True), (wrong, False)):
            for sign in (".", "/", " - "):
                yield sign.join(value[k:k + 4] for k in range(0, len(value), 4)), "", real
            yield value, f" {number}", real
    else:
        yield f"00{find[1:]}", "", True
        yield find.replace(" ", "/"), "", True
        yield "+" + "/".join(_RUN.findall(find)), "", True
        yield find, f" {number}", True
        yield find, " " + ".".join(map(str, rng.integers(1, 256, 4))), True


_MARKED = pa.schema([("id", pa.int64()), ("content", pa.int64()), ("plain", pa.list_(pa.int32())), ("around", pa.list_(pa.string())),
                     ("proposed", pa.list_(pa.int32())), ("features", pa.list_(pa.float32()))])
_MARKED_TYPE = "id long, content long, plain array<int>, around array<string>, proposed array<int>, features array<float>"


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plain finds with their surroundings, and proposals with their features; both as flat lists."""
    for batch in batches:
        out = []
        for value in batch.column(2):
            text = value.as_py() or ""
            plain = plain_spans(text)
            proposed = list(proposed_spans(text, plain))
            out.append(([x for s in plain for x in s], [text[max(0, s - AROUND):e + AROUND] for s, e, _ in plain],
                        [x for s in proposed for x in s], [x for s in proposed for x in features(text, s)]))
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(
            pa.array(list(c), f.type) for c, f in zip(columns, list(_MARKED)[2:], strict=True))], schema=_MARKED)


_EXAMPLES = pa.schema([("features", pa.list_(pa.float32())), ("label", pa.int32()), ("fold", pa.int32())])


def _respell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples from finds (``pick, start, end, kind, around``): each spelling put in the place of the find."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            rng = np.random.default_rng(abs(r["pick"]))
            left = min(r["start"], AROUND)
            find = r["around"][left:left + r["end"] - r["start"]]
            before, after = r["around"][:left], r["around"][left + len(find):]
            for value, rest, real in spellings(find, r["kind"], rng):
                text, end = before + value + rest + after, left + len(value)
                for span in proposed_spans(text, []):
                    if span[1] > left and span[0] < end:
                        out.append((features(text, span), int(real and span == (left, end, r["kind"])), r["pick"] % 4))
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*out) if out else [[]] * 3, _EXAMPLES, strict=True)], schema=_EXAMPLES)


class Trees:
    """Boosted trees as arrays, for scoring many proposals at once."""

    def __init__(self, nodes: list, weights: list[float]):
        trees: list[list] = [[] for _ in weights]
        for tree, node in sorted((r["treeID"], r["nodeData"]) for r in nodes):
            threshold = node["split"]["leftCategoriesOrThreshold"]
            trees[tree].append((node["leftChild"], node["rightChild"], node["split"]["featureIndex"], threshold[0] if threshold else 0.0, node["prediction"]))
        self.trees = [[np.array(c) for c in zip(*t)] for t in trees]
        self.weights = weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of features is personal data."""
        margin = np.zeros(len(x))
        for weight, (left, right, feature, threshold, value) in zip(self.weights, self.trees, strict=True):
            at = np.zeros(len(x), dtype=np.int64)
            while (inner := left[at] >= 0).any():
                low = x[np.arange(len(x)), feature[at]] <= threshold[at]
                at = np.where(inner, np.where(low, left[at], right[at]), at)
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))


def threshold_for(levels: np.ndarray, rows: np.ndarray, real: np.ndarray, precision: float) -> float:
    """The lowest threshold at which ``precision`` of the rows at or above it are ``real``; above 1 if there is none.

    ``rows`` and ``real`` count the rows at each of the different ``levels``.
    """
    order = np.argsort(-levels)
    good = np.flatnonzero(np.cumsum(real[order]) >= precision * np.cumsum(rows[order]))
    return float(levels[order][good[-1]]) / LEVELS if len(good) else 2.0


def _score_levels(trees: Trees):
    """``kind, level, label, copies`` of examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[:, :4].argmax(1).astype(np.int32)), pa.array(np.floor(trees.scores(x) * LEVELS).astype(np.int32)), batch["label"], batch["copies"]],
                names=["kind", "level", "label", "copies"])

    return run


def learn(marked: DataFrame, precision: float) -> tuple[Trees, np.ndarray] | None:
    """Trees and a threshold per kind, from all finds and proposals of the corpus; None without finds.

    Equal examples are counted, and weigh as much as they are many.
    """
    spark = marked.sparkSession
    finds = marked.where("size(plain) > 0").select("id", "content", F.posexplode("around").alias("n", "around"), "plain").select(
        F.xxhash64("id", "content", "n").alias("pick"), *(F.col("plain")[F.col("n") * 3 + k].alias(c) for k, c in enumerate(("start", "end", "kind"))), "around")
    respelled = finds.mapInArrow(_respell, "features array<float>, label int, fold int")
    others = marked.where("size(proposed) > 0").select("id", "content", "features", F.explode(F.sequence(F.lit(0), (F.size("proposed") / 3 - 1).cast("int"))).alias("n"))
    others = others.select(
        F.slice("features", (F.col("n") * FEATURES + 1).cast("int"), FEATURES).alias("features"), F.lit(0).alias("label"),
        F.pmod(F.xxhash64("id", "content", "n"), F.lit(4)).cast("int").alias("fold"), F.lit(True).alias("natural"))
    examples = respelled.withColumn("natural", F.lit(False)).unionByName(others)
    same = ["features", "label", "fold", "natural"]
    examples = stored(examples.groupBy(*same).agg(F.count(F.lit(1)).alias("copies")).sortWithinPartitions(*same), "proposal-examples")
    if examples.where("fold > 0").agg(F.count_distinct("label")).first()[0] < 2:
        return None

    trees = GBTClassifier(featuresCol="vector", weightCol="copies", maxIter=15, maxDepth=5, stepSize=0.3, seed=7)
    examples = examples.withColumn("vector", array_to_vector(F.col("features").cast("array<double>")))
    # Some proposals are personal data that nobody has marked: those that look like it don't count as ordinary text.
    first = trees.fit(examples.where("fold > 0"))
    examples = stored(first.transform(examples).where("not natural or prediction = 0").select("features", "vector", "label", "fold", "copies"), "clear-examples")
    model = trees.fit(examples.where("fold > 0"))
    path = scratch_path(spark, "proposal-trees")
    model.save(path)
    trees = Trees(spark.read.parquet(f"{path}/data").collect(), model.treeWeights)
    held = examples.where("fold = 0").select("features", "label", "copies").mapInArrow(_score_levels(trees), "kind int, level int, label int, copies long")
    counts = held.groupBy("kind", "level").agg(F.sum("copies").alias("rows"), F.sum(F.col("label") * F.col("copies")).alias("real")).toPandas()  # at most LEVELS a kind
    of = [counts[counts.kind == k] for k in range(4)]
    return trees, np.array([threshold_for(c.level.to_numpy(), c.rows.to_numpy(), c.real.to_numpy(), precision) for c in of])


_SPAN = "struct<kind:string,start:int,end:int,score:double>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
_RESULT = pa.schema([("id", pa.int64()), ("content", pa.int64()), ("plain", _SPANS), ("spans", _SPANS)])


def _select(learned):
    """Adds the best proposals at or above their kind's threshold; of overlapping ones the better, then longer one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["proposed"].flatten().to_numpy().reshape(-1, 3)
            bounds = np.concatenate([[0], np.cumsum(batch["proposed"].value_lengths().to_numpy() // 3)])
            scores, good = np.zeros(len(size)), np.zeros(len(size), dtype=bool)
            if learned and len(size):
                trees, thresholds = learned
                scores = trees.scores(batch["features"].flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64))
                good = scores >= thresholds[size[:, 2]]
            plain, spans = [], []
            for k, flat in enumerate(batch["plain"].to_pylist()):
                plain.append([(KINDS[kind], s, e, 1.0) for s, e, kind in zip(*[iter(flat)] * 3, strict=True)])
                rows = bounds[k] + np.flatnonzero(good[bounds[k]:bounds[k + 1]])
                added: list[tuple] = []
                free = np.ones(int(size[rows, 1].max() - size[rows, 0].min()) if len(rows) else 0, dtype=bool)
                low = size[rows, 0].min() if len(rows) else 0
                for r in sorted(rows.tolist(), key=lambda r: (-scores[r], size[r, 0] - size[r, 1], size[r, 0], size[r, 2])):
                    s, e, kind = size[r].tolist()
                    if free[s - low:e - low].all():
                        free[s - low:e - low] = False
                        added.append((KINDS[kind], s, e, float(scores[r])))
                spans.append(sorted(plain[-1] + added, key=lambda x: (x[1], KINDS.index(x[0]))))
            named = [[[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in row] for row in c] for c in (plain, spans)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["content"], *(pa.array(c, _SPANS) for c in named)], schema=_RESULT)

    return run


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = PRECISION) -> DataFrame:
    """Where each document names personal data: ``id, content`` (hash of the text), ``plain, spans``.

    Both lists hold ``kind, start, end, score``, by start and kind; positions
    count characters and ``end`` is exclusive. ``plain`` has what a fixed format
    finds: ``name@host.tld``; four numbers up to 255 with dots; 12 to 19 digits,
    single blanks or hyphens between them, with a right check digit; a plus and
    9 to 15 digits. ``spans`` adds proposals that the trees accept. These never
    overlap a plain find or each other.

    Trees and thresholds are fitted on all plain finds in other spellings and
    on all proposals, which count as ordinary text unless a first fit takes
    them for personal data.
    A corpus without plain finds teaches nothing and gets no additions. Null
    texts are empty and have no spans. There is a row per input row, repeated
    ones too; other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
    marked = stored(texts.mapInArrow(_mark, _MARKED_TYPE), "personal-data")
    learned = learn(marked, precision)
    return marked.select("id", "content", "plain", "proposed", "features").mapInArrow(
        _select(learned), f"id long, content long, plain array<{_SPAN}>, spans array<{_SPAN}>")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of the ``spans`` replaced by its kind, such as ``[email]``; of overlapping ones the first counts."""
    start = F.struct(F.lit(0).alias("done"), F.lit("").alias("out"))
    step = lambda a, s: F.when(s["start"] < a["done"], a).otherwise(F.struct(s["end"].alias("done"), F.concat(
        a["out"], F.substring(text, a["done"] + 1, s["start"] - a["done"]), F.lit("["), s["kind"], F.lit("]")).alias("out")))
    return F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["done"] + 1, F.char_length(text))))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
