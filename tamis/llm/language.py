"""Language identification by compression.

For each language a raw-content zstandard dictionary is filled with labelled text. A text is
compressed once per dictionary; the language whose dictionary leaves it smallest is the one
whose letter sequences it shares. When the sizes are nearly equal the text is rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Text is compressed in pieces of this many bytes, so a long text keeps meeting the dictionary
# instead of its own earlier lines.
PIECE = 2048
# Follows every piece. Without something that compresses well, a few bytes are stored as they are,
# whatever the dictionary holds.
TAIL = b"\n" * 128
LEVEL = 6
# Rejects a text that two languages suit equally well, which gives 0.5. On held-out documents that
# is one in a thousand, most of them of one or two words.
LEAST_CONFIDENCE = 0.51


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     key: str = "doc_id", documents: int = 400, size: int = 100_000,
                     ) -> dict[str, bytes]:
    """Sample text per language for the dictionaries, at most ``size`` bytes each.

    About ``documents`` rows per language are drawn by a hash of their key, and each gives an
    equal share of the sample, from a place drawn by the same key, so that headers which many
    texts open with do not fill it; rows without text or language are left out. Only this bounded
    sample reaches the caller.
    """
    share = max(64, 2 * size // documents)
    usable = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, documents / n)])
    places = F.greatest(F.length(text) - share, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.col(key), F.lit("place")), places).cast("int") + 1
    rows = (usable.where(draw < rate[F.col(lang)])
            .select(F.col(lang), F.xxhash64(F.col(key)),
                    F.lower(F.substring(F.col(text), start, F.lit(share))))
            .distinct().collect())
    samples = defaultdict(list)
    for language, _, piece in sorted(rows):
        samples[language].append(piece)
    return {k: "\n".join(dict.fromkeys(v)).encode()[:size] for k, v in samples.items()}


class LanguageModel:
    """One compressor per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        self.packers = []
        for name in self.names:
            words = zstandard.ZstdCompressionDict(
                samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of the text under each language's dictionary."""
        raw = text.lower().encode("utf-8", "surrogatepass")
        pieces = [raw[i:i + PIECE] + TAIL for i in range(0, len(raw), PIECE)]
        return np.array([sum(len(p.compress(x)) for x in pieces) for p in self.packers])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest size (the first by name of equals) and its share of
        confidence, which halves for each byte that another language is larger."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        return self.names[best], float(1 / np.exp2(np.minimum(sizes[best] - sizes, 0)).sum())


def identify_language(documents: DataFrame, samples: dict[str, bytes], text: str = "text",
                      min_score: float = LEAST_CONFIDENCE) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to ``documents``.

    ``lang_pred`` is ``und`` with score 0 where the text is NULL or has no letter. A row is
    accepted when it has a language and its score is at least ``min_score``. Only the text is
    looked at. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(samples)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(shared.value)
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found = documents.withColumn("_tamis_language", predict(F.col(text)))
    return found.withColumns({
        "lang_pred": F.col("_tamis_language.lang"),
        "score": F.col("_tamis_language.score"),
        "accepted": (F.col("_tamis_language.lang") != UNDETERMINED)
        & (F.col("_tamis_language.score") >= min_score),
    }).drop("_tamis_language")


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the rows of one fold, dealt by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold
