"""Label the languages of a text, word by word.

The script of a word leaves only the languages written in it.  Those are scored
by the letter pairs and triples of the word, and the Viterbi path through the
words, on which changing the language costs something, gives spans of one
language each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.frames import map_columns, row_key
from kiln.llm.shingles import batches_by_size, code_points, letters, mix, word_characters, word_spans

#: Documents of each language that the model learns from, and the size of its table.
LEARNED_DOCUMENTS = 999
BUCKETS = 1 << 16
#: Log-probability that a change of language costs.
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"

#: First code points of ranges and the script that each range holds; 0 is any other.
SCRIPTS = (
    (0x0000, "other"), (0x0041, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"), (0x32000, "other"),
)
_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@dataclass(frozen=True)
class LanguageModel:
    """Languages by name, log-probabilities of hashed letter runs, and the scripts that each is written in."""

    names: list[str]
    scores: np.ndarray  # buckets x languages
    scripts: np.ndarray  # scripts x languages, whether used
    usual: int  # the language of most learned letters


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the texts in lower case, ends of their words and each word's text."""
    lowered = [t.lower() for t in texts]
    points = code_points("\n".join(lowered) + "\n")
    starts, ends = word_spans(points)
    seen = np.concatenate(([0], np.cumsum(letters()[points])))
    some = seen[ends] > seen[starts]
    starts, ends = starts[some], ends[some]
    begins = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    return points, starts, ends, np.searchsorted(begins, starts, "right") - 1


def _letter_runs(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the pairs and triples that end at each character of the words, and at the blank after them."""
    inside = np.zeros(len(points) + 1, np.int8)
    inside[starts] += 1
    inside[np.minimum(ends + 1, len(points))] -= 1
    at = np.flatnonzero(np.cumsum(inside)[:-1])  # ends + 1 may be the next start: still inside
    letter = np.where(word_characters()[points], points, 32).astype(np.uint64)
    one = letter[at]
    two = np.where(at > 0, letter[at - 1], 32).astype(np.uint64)
    three = np.where((at > 1) & (two != 32), letter[at - 2], 32).astype(np.uint64)
    pair = mix(one * np.uint64(0x110000) + two)
    triple = mix(pair + three + np.uint64(1))
    return at, np.stack((pair & np.uint64(buckets - 1), triple & np.uint64(buckets - 1)), 1).astype(np.int64)


def _scripts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word's first letter."""
    return _SCRIPT[np.searchsorted(_STARTS, points[starts], "right") - 1]


def learn_languages(docs: DataFrame, per_language: int = LEARNED_DOCUMENTS, buckets: int = BUCKETS) -> LanguageModel | None:
    """A model from the texts and languages of ``docs`` (doc_id, text, lang); None without any labelled text.

    Of each language, ``per_language`` documents are learned from, chosen by a hash
    of their rows: this bounds the labelled sample.  The table that comes to the
    driver has ``buckets`` numbers for each language, however many documents there are.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "lang").alias("_order"))
    # The last hash that each language takes in, found without moving texts: one row for each language.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("_order"))
    last = labelled.select("lang", "_order").withColumn("_nth", nth).where(F.col("_nth") <= per_language).groupBy("lang").agg(F.max("_order").alias("_last"))
    chosen = labelled.join(F.broadcast(last), "lang").where("_order <= _last")

    def count(batch: pa.RecordBatch) -> dict:
        """For each language of the batch, its letter runs by bucket and then its words by script."""
        langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
        names, counts = sorted(set(langs)), []
        for name in names:
            total = np.zeros(buckets + len(_NAMES), np.int64)
            own = [t for t, lang in zip(texts, langs) if lang == name]
            for low, high in batches_by_size(own):
                points, starts, ends, _ = _words(own[low:high])
                if len(starts):
                    total[:buckets] += np.bincount(_letter_runs(points, starts, ends, buckets)[1].ravel(), minlength=buckets)
                    total[buckets:] += np.bincount(_scripts(points, starts), minlength=len(_NAMES))
            counts.append(total)
        return {"lang": names, "counts": counts}

    parts = map_columns(chosen.select("lang", "text"), count, "lang string, counts array<long>")
    found = parts.select("lang", F.posexplode("counts").alias("at", "n")).where("n > 0").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(found["lang"].unique().to_pylist())
    if not names:
        return None
    counts = np.zeros((buckets + len(_NAMES), len(names)))
    counts[found["at"].to_numpy(), np.searchsorted(names, found["lang"].to_numpy(zero_copy_only=False).astype(str))] = found["n"].to_numpy()
    runs, scripts = counts[:buckets], counts[buckets:]
    chance = (runs + 0.5) / (runs.sum(0) + 0.5 * buckets)
    return LanguageModel(names, np.log(chance).astype(np.float32), scripts >= 0.001 * scripts.sum(0), int(scripts.sum(0).argmax()))


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; ``counts`` words belong to each text in turn.

    All texts take a step at a time, the longest first, so that the work in Python
    is as long as the longest text and not as all of them.
    """
    order = np.argsort(-counts, kind="stable")
    firsts = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] + 1 if len(sizes) else 0), "right")
    came = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(sizes), scores.shape[1]), np.float64)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        n = active[step]
        at = firsts[:n] + step
        if step:
            before = best[:n]
            top = before.argmax(1)
            change = before[np.arange(n), top] - penalty
            stay = before >= change[:, None]
            came[at] = np.where(stay, own, top[:, None])
            best[:n] = np.where(stay, before, change[:, None])
        best[:n] += scores[at]
    path = np.zeros(len(scores), np.int16)
    now = best.argmax(1)
    for step in range(int(sizes[0]) - 1 if len(sizes) else -1, -1, -1):
        n = active[step]
        at = firsts[:n] + step
        path[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return path


def label_texts(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[tuple[str, float, list]]:
    """(language, its share of the letters, spans) of each text; a span is (start, end, language) in code points of the lower-case text."""
    points, starts, ends, of = _words(texts)
    out: list[tuple[str, float, list]] = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not len(starts):
        return out
    at, runs = _letter_runs(points, starts, ends, len(model.scores))
    scores = np.add.reduceat(model.scores[runs[:, 0]] + model.scores[runs[:, 1]], np.searchsorted(at, starts))
    # Languages not written in a word's script are out, unless none is.
    possible = model.scripts[_scripts(points, starts)]
    scores = np.where(possible.any(1, keepdims=True), np.where(possible, scores, scores - 1e4), 0)
    counts = np.bincount(of, minlength=len(texts))
    path = viterbi(scores, counts, penalty)

    sizes = ends - starts
    shares = np.bincount(of * len(model.names) + path, sizes, len(texts) * len(model.names)).reshape(len(texts), -1)
    cuts = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) | (of[1:] != of[:-1]))))
    lasts = np.append(cuts[1:], len(path)) - 1
    begins = np.cumsum([0, *(len(t.lower()) + 1 for t in texts)])
    spans: list[list] = [[] for _ in texts]
    known = np.bincount(of, possible.any(1), len(texts)) > 0
    for a, b in zip(cuts, lasts):
        spans[of[a]].append((int(starts[a] - begins[of[a]]), int(ends[b] - begins[of[a]]), model.names[path[a]]))
    for i in np.flatnonzero(counts):
        top = int(shares[i].argmax()) if known[i] else model.usual
        out[i] = (model.names[top], float(shares[i, top] / shares[i].sum()), spans[i])
    return out


def identify_languages(docs: DataFrame, model: LanguageModel | None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(row_key, doc_id, lang_pred, score, spans) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the language of most letters, ``score`` its share of them and
    ``spans`` the stretches of one language.  A text that is null or has no letter
    gets ``und``, 0 and no spans, as all do without a model.  Only the text counts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def label(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch["text"].to_pylist()]
        found: list = []
        for low, high in batches_by_size(texts, 1 << 21):
            found += label_texts(texts[low:high], model, penalty) if model else [(UNDETERMINED, 0.0, [])] * (high - low)
        return {
            "row_key": batch["row_key"], "doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
            "spans": [[{"start": a, "end": b, "lang": lang} for a, b, lang in f[2]] for f in found],
        }

    return map_columns(
        docs.select(row_key().alias("row_key"), "doc_id", "text"), label,
        f"row_key binary, doc_id {id_type}, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>",
    )
