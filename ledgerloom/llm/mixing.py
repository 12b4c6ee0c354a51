"""Mixing documents so that domains get set shares of the tokens.

Documents do not belong to one domain each. A naive Bayes classifier, learned from a
labelled table, gives every document a posterior over the domains, and its tokens count
for a domain in proportion. How often each document is taken, its rate, is then fitted:
the expected tokens of every domain should meet the targets. That is a least-squares
problem with bounded rates, solved by projected gradient descent. A step needs one number
per domain from all documents, so each is one small aggregate over them.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.support import read_table, stored

#: Labelled rows to learn from, at most about this many, and hashed features of the model.
SAMPLE_ROWS = 20_000
FEATURES = 1 << 14

#: The share of all domains' features that each domain is given besides its own.
SMOOTHING = 0.01

#: Gradient steps at most, and the error of a domain's total, in shares of its tokens,
#: that ends them earlier.
STEPS = 25
TOLERANCE = 1e-3

#: Token shares of the mix made from the stored tables.
TARGETS = {"clean": 0.97, "junk": 0.02, "toxic": 0.01}


def _tokens(text: str | Column) -> Column:
    """Words and runs of signs; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0)),
                      F.array().cast("array<string>"))


def _features(tokens: str | Column) -> Column:
    """Numbers of the hashed features that occur, each once."""
    return F.array_distinct(F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(FEATURES)).cast("int")))


def _constant(values: list[float]) -> Column:
    """A constant array, as one literal however long it is."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def learn_domains(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> dict[str, tuple[float, list[float]]]:
    """Per domain the log prior and the log probability of every feature, 0 for unseen ones.

    ``labels`` names the ``domain`` of documents by id. At most about ``SAMPLE_ROWS`` of its
    rows are used, drawn by a hash of the id before any text is read; so few ids can be
    sent to all tasks. Rows with a null id, text or domain are not used.

    Frequencies are smoothed towards those of all domains together. A rare word then says
    little about the domain, however few documents a domain has, and a word that no
    labelled document holds says nothing.
    """
    labels = labels.select(F.col(id_col).alias("id"), "domain").dropna()
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    sample = texts.join(F.broadcast(drawn), "id")
    features = sample.select("domain", F.explode(F.concat(F.array(F.lit(-1)), _features(_tokens("text")))).alias("f"))
    counts: dict[str, dict[int, int]] = {}
    for row in features.groupBy("domain", "f").count().collect():
        counts.setdefault(row["domain"], {})[row["f"]] = row["count"]
    seen = sum(c[-1] for c in counts.values())
    overall = [sum(c.get(f, 0) for c in counts.values()) for f in range(FEATURES)]
    model = {}
    for domain, c in sorted(counts.items()):
        total = sum(c.values()) - c[-1] + SMOOTHING * sum(overall)
        model[domain] = log(c[-1] / seen), [log((c.get(f, 0) + SMOOTHING * n) / total) if n else 0.0
                                            for f, n in enumerate(overall)]
    return model


def with_posteriors(docs: DataFrame, model: dict[str, tuple[float, list[float]]],
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the length of the text, and ``p``, its posterior by domain
    in the order of ``model``."""
    (_, (base_prior, base)), *others = model.items()
    docs = docs.withColumn("p", _tokens(text_col))
    docs = docs.withColumns({"tokens": F.size("p"), "p": _features("p")})

    def odds(prior: float, weights: list[float]) -> Column:
        gains = _constant([x - y for x, y in zip(weights, base)])
        return F.aggregate("p", F.lit(prior - base_prior), lambda total, f: total + F.get(gains, f))

    docs = docs.withColumn("p", F.array(F.lit(0.0), *[odds(*learned) for _, learned in others]))
    among = lambda x: F.aggregate("p", F.lit(0.0), lambda s, y: s + F.exp(F.least(y - x, F.lit(700.0))))
    return docs.withColumn("p", F.transform("p", lambda x: 1 / among(x)))


def _weighed(values: list[float]) -> Column:
    """The mean of one value per domain over a document's posterior."""
    return reduce(lambda a, b: a + b, (F.col("p")[d] * F.lit(v) for d, v in enumerate(values)))


def fit_rates(members: DataFrame, shares: list[float], tokens: float | None = None,
              max_rate: float = 1.0, whole: int | None = None) -> Column:
    """The rate of a document as an expression over its posterior ``p``.

    ``members`` has ``tokens`` and ``p`` of every document, ``shares`` the target share of
    each domain. ``tokens`` is the size of the mix; by default it is the largest that takes
    no document more than ``max_rate`` times. With ``whole``, the number of a domain, it is the
    size at which that domain is taken in full; others that are too small for their share
    are then taken in full too. Domains without tokens are left out.

    The fit starts from the rates that would be right if every document had one domain.
    Errors are relative to a domain's tokens, and gradients to a document's. The largest
    curvature is then 1, so steps of length 1 converge for any documents.
    """
    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("tokens") * F.col("p")[d] * rate) for d in range(len(shares))]
        return [x or 0.0 for x in members.agg(*sums).first()]

    held = totals(F.lit(1.0))
    used = [w if h > 0 else 0.0 for w, h in zip(shares, held)]
    if not sum(used):
        return F.lit(0.0)
    sizes = {d: max_rate * h / (w / sum(used)) for d, (w, h) in enumerate(zip(used, held)) if w}
    size = sizes.get(whole, min(sizes.values())) if tokens is None else tokens
    targets = [min(w / sum(used) * size, max_rate * h) for w, h in zip(used, held)]
    rate = F.greatest(F.lit(0.0), F.least(F.lit(max_rate), _weighed([t / h if h > 0 else 0.0
                                                                     for t, h in zip(targets, held)])))
    for _ in range(STEPS):
        errors = [(x - t) / h if h > 0 else 0.0 for x, t, h in zip(totals(rate), targets, held)]
        if max(map(abs, errors)) < TOLERANCE:
            break
        rate = F.greatest(F.lit(0.0), F.least(F.lit(max_rate), rate - _weighed(errors)))
    return rate


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                  text_col: str = "text", keep: list[str] | None = None, tokens: float | None = None,
                  max_rate: float = 1.0, whole: str | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) and a struct ``mix``: ``tokens``, the
    posterior ``p`` by domain, the fitted ``rate`` and ``copies``, how often the document is
    taken.

    ``labels`` has the ``domain`` of some documents by id; ``targets`` the token share of each
    domain, 0 for those it does not name. The domain ``whole`` is taken in full and sets the
    size of the mix, see :func:`fit_rates`. ``copies`` rounds the rate up or down by a
    hash of the id, or of the row's place where it has none, so sums over many documents
    follow the rates. A null text has no tokens
    and the prior as its posterior. A column named ``mix`` is replaced. Without labelled
    rows no domain can be told apart, and every document is taken once.
    """
    columns = [F.col(c).alias(f"doc_{c}") for c in keep or docs.columns if c != "mix"]
    own = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    rows = docs.select(*columns, F.col(text_col).alias("text"), F.xxhash64(F.lit("mix"), own).alias("draw"))
    model = learn_domains(docs, labels, id_col, text_col) or {"all": (0.0, [0.0] * FEATURES)}
    members = stored(with_posteriors(rows, model).drop("text"), "members")
    shares = [targets.get(d, 0.0) for d in model] if len(model) > 1 else [1.0]
    rate = fit_rates(members, shares, tokens, max_rate, list(model).index(whole) if whole in model else None)
    chance = F.pmod("draw", F.lit(1 << 30)) / F.lit(1 << 30)
    posterior = F.map_from_arrays(F.array(*map(F.lit, model)), "p")
    return members.withColumn("rate", rate).select(
        *[F.col(f"doc_{c}").alias(c) for c in keep or docs.columns if c != "mix"],
        F.struct("tokens", posterior.alias("p"), "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
        .alias("mix"))


def domains(labels: DataFrame) -> DataFrame:
    """The domain of every labelled document: toxic, junk or clean."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk")
              .when(F.col("quality") == 1, "clean"))
    return labels.select("doc_id", domain.alias("domain"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document its ``tokens``, posterior of each domain, ``rate`` and ``copies`` in
    a mix with the token shares of ``TARGETS``."""
    docs = read_table(spark, root, "documents")
    mixed = mix_documents(docs, domains(read_table(spark, root, "labels")), TARGETS, keep=["doc_id"])
    return mixed.select("doc_id", "mix.tokens", *[F.col("mix.p")[d].alias(f"p_{d}") for d in TARGETS],
                        "mix.rate", "mix.copies")
