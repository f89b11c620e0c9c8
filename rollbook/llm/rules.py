"""Quality rules: counts that give away broken texts, and distances to how a language looks.

A document's shares of character classes and of common words are compared with
those of a known language by the Jensen-Shannon distance. The language is the
one with the most common words in the text, so a wrong label does no harm. As
languages differ in how much of a text their common words make up, the word
distance is a part of what a text without any such word would have. Each distance
has a least length below which it says little and isn't used. Texts mostly in
another script than Latin have no word distance, as no known language fits them;
other languages in Latin script are held against the nearest known one.

Null and empty texts have no words and fail for being short. Each document is
judged on its own, so ties and repeated rows need no care. Columns named like
the added ones are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of common words in running text, in thousandths.
COMMON_WORDS = {
    "en": {"the": 60, "of": 33, "and": 28, "to": 26, "a": 22, "in": 21, "is": 10, "that": 10, "it": 9, "for": 9},
    "de": {"der": 34, "die": 34, "und": 28, "in": 18, "den": 13, "von": 11, "zu": 11, "das": 11, "mit": 9, "ist": 9},
    "fr": {"de": 48, "la": 27, "le": 22, "et": 20, "les": 19, "des": 16, "en": 12, "un": 11, "une": 9, "que": 9},
    "es": {"de": 62, "la": 36, "que": 29, "el": 28, "en": 26, "y": 25, "a": 18, "los": 17, "un": 11, "las": 10},
    "it": {"di": 35, "e": 27, "la": 20, "che": 20, "il": 18, "in": 14, "a": 13, "un": 12, "per": 12, "le": 10, "del": 9, "non": 9},
    "pt": {"de": 45, "a": 30, "e": 28, "o": 28, "que": 25, "do": 16, "da": 15, "em": 13, "um": 11, "para": 10},
    "nl": {"de": 50, "van": 26, "het": 24, "een": 24, "en": 24, "in": 18, "te": 12, "is": 11, "dat": 10, "op": 10},
    "sv": {"och": 30, "i": 24, "att": 22, "en": 18, "som": 16, "det": 14, "på": 14, "är": 12, "av": 12, "för": 11},
    "da": {"og": 30, "i": 24, "at": 20, "en": 17, "det": 16, "er": 15, "til": 14, "af": 14, "på": 12, "der": 12},
    "pl": {"w": 28, "i": 24, "na": 17, "z": 16, "się": 16, "nie": 14, "do": 12, "to": 10, "że": 9, "jest": 7, "a": 7, "o": 6},
    "cs": {"a": 28, "v": 20, "se": 18, "na": 16, "je": 12, "že": 9, "s": 8, "z": 8, "do": 7, "o": 7, "to": 7, "i": 6},
    "ro": {"de": 38, "și": 32, "în": 24, "a": 20, "la": 14, "cu": 12, "pe": 11, "o": 10, "că": 9, "din": 9},
    "hu": {"a": 70, "az": 25, "és": 20, "egy": 13, "hogy": 12, "nem": 10, "is": 9},
    "tr": {"bir": 28, "ve": 24, "bu": 14, "da": 10, "de": 10, "için": 8, "ile": 6, "çok": 6, "o": 6, "daha": 5, "gibi": 4, "sonra": 4},
    "id": {"yang": 28, "dan": 25, "di": 18, "dengan": 11, "dari": 11, "untuk": 10, "itu": 9, "ini": 9, "pada": 9, "dalam": 8},
}

#: Shares of capitals A-Z, digits, punctuation, symbols and whitespace in running text, in thousandths; what is left are
#: other letters and marks.
CHARACTER_CLASSES = {
    "en": [30, 10, 30, 2, 165], "de": [55, 10, 30, 2, 140], "fr": [27, 10, 38, 2, 160], "es": [26, 10, 30, 2, 165],
    "it": [26, 10, 32, 2, 155], "pt": [28, 10, 32, 2, 160], "nl": [30, 10, 30, 2, 155], "sv": [28, 10, 28, 2, 150],
    "da": [30, 10, 30, 2, 150], "pl": [28, 10, 35, 2, 135], "cs": [26, 10, 38, 2, 150], "ro": [28, 10, 32, 2, 155],
    "hu": [28, 10, 40, 2, 135], "tr": [30, 10, 32, 2, 125], "id": [32, 10, 30, 2, 135],
}

MAX_CHARACTER_DISTANCE, LEAST_CHARACTERS = 0.2, 200

#: As a part of the distance that a text without any common word has.
MAX_WORD_DISTANCE, LEAST_WORDS = 0.84, 60

#: Words in a run that shouldn't occur twice.
RUN_WORDS = 8

#: Letters and marks of scripts that none of the known languages use.
OTHER_SCRIPTS = r"[\p{L}\p{M}&&[^\p{IsLatin}]]"

WHITESPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body for a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Distance of a histogram to reference shares; 1 for one without counts."""
    def part(share: Column, middle: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)

    def distance(total: Column) -> Column:
        terms = F.zip_with(counts, reference, lambda count, share: let(
            count / total, lambda own: part(own, (own + share) / 2) + part(share, (own + share) / 2)))
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))

    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda total: F.when(total > 0, distance(total)).otherwise(1.0))


def with_rest(shares: Iterable[int]) -> list[float]:
    values = [share / 1000 for share in shares]
    return [*values, 1 - sum(values)]


def distance_without_common_words(shares: Iterable[int]) -> float:
    common = sum(shares) / 1000
    middle = 1 - common / 2
    return math.sqrt((common - math.log2(middle) + (1 - common) * math.log2((1 - common) / middle)) / 2)


def known_languages() -> Column:
    """What is known of each language: its common words, their shares, the distance without any, and its character classes."""
    def numbers(values: list[float]) -> Column:
        return F.array(*map(F.lit, values))

    return F.array(*(F.struct(
        F.array(*map(F.lit, shares)).alias("words"), numbers(with_rest(shares.values())).alias("shares"),
        F.lit(distance_without_common_words(shares.values())).alias("farthest"),
        numbers(with_rest(CHARACTER_CLASSES[name])).alias("characters")) for name, shares in COMMON_WORDS.items()))


def count_of(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def character_distance(text: Column, symbols: Column, word_chars: Column, reference: Column) -> Column:
    """Distance of a text's character classes to a language's; its symbols and characters in words are counted already."""
    capitals, digits, marks = (count_of(text, pattern) for pattern in ("[A-Z]", "[0-9]", r"[.,;:!?'\"()-]"))
    found = F.array(capitals, digits, marks, symbols, F.length(text) - word_chars)
    counts = let(found, lambda found: F.concat(found, F.array(F.length(text) - F.aggregate(found, F.lit(0).cast("long"), lambda a, b: a + b))))
    return let(F.transform(counts, lambda count: count.cast("double")),
               lambda counts: jensen_shannon_distance(counts, reference))


def compared_words(words: Column) -> Column:
    """The distance of a text's common words to the language with the most of them, and that language's character classes."""
    def found(common: Column, wanted: list[str]) -> Column:
        return F.size(F.filter(common, lambda word: word.isin(wanted)))

    def nearest(common: Column) -> Column:
        """The first of the languages with the most common words."""
        numbers = [F.struct(found(common, list(shares)), F.lit(-place).alias("place")) for place, shares in enumerate(COMMON_WORDS.values())]
        return known_languages()[-F.greatest(*numbers)["place"]]

    def distance(common: Column, language: Column) -> Column:
        counts = F.transform(language["words"], lambda wanted: F.size(F.filter(common, lambda word: word == wanted)).cast("double"))
        return let(counts, lambda counts: let(
            F.concat(counts, F.array(F.size(words) - F.aggregate(counts, F.lit(0.0), lambda a, b: a + b))),
            lambda counts: jensen_shannon_distance(counts, language["shares"]) / language["farthest"]))

    every = sorted({word for shares in COMMON_WORDS.values() for word in shares})
    return let(F.filter(words, lambda word: word.isin(every)), lambda common: let(nearest(common), lambda language: F.struct(
        F.when(F.size(words) >= LEAST_WORDS, distance(common, language)).alias("distance"), language["characters"].alias("characters"))))


def repeated_words(words: Column) -> Column:
    """How many words stand in runs of eight words that occur twice or more in the text."""
    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(starts, start, lambda done, first: F.struct(
            (done["total"] + first + RUN_WORDS - F.greatest(first, done["end"])).alias("total"), (first + RUN_WORDS).alias("end")),
            lambda done: done["total"])

    def starts(ordered: Column) -> Column:
        def same(place: Column, run: Column) -> Column:
            return F.coalesce(F.get(ordered, place)["hash"] == run["hash"], F.lit(False))

        repeated = F.filter(ordered, lambda run, place: same(place - 1, run) | same(place + 1, run))
        return F.array_sort(F.transform(repeated, lambda run: run["place"]))

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, place: F.struct(run.alias("hash"), place.alias("place")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            let(F.array_sort(placed), lambda ordered: covered(starts(ordered))))

    def joined(runs: Column, step: int, both: Callable[[Column, Column], Column]) -> Column:
        """Hashes of longer runs: each run with the one `step` places on."""
        rest = F.size(runs) - step
        return F.zip_with(F.slice(runs, F.lit(1), rest), F.slice(runs, F.lit(step + 1), rest), both)

    def longer(runs: Column, step: int) -> Column:
        return joined(runs, step, lambda a, b: a.bitwiseXOR(F.shiftleft(b, step)))

    def of_four(fours: Column) -> Column:
        """Without a run of four words that occurs twice, there is none of eight."""
        return F.when(F.size(F.array_distinct(fours)) == F.size(fours), 0).otherwise(let(longer(fours, 4), count))

    pairs = joined(words, 1, lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(words) < RUN_WORDS, 0).otherwise(let(pairs, lambda pairs: let(longer(pairs, 2), of_four)))


def with_quality_rules(documents: DataFrame) -> DataFrame:
    """Add the counts, the distances and the verdicts base_failed and kept to documents."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            compared_words(words).alias("compared"),
        )

    words = F.array_remove(F.split(text, WHITESPACE), "")
    added = documents.withColumns({
        "measured": let(words, measured),
        "n_symbols": count_of(text, r"[#*$%&|<>]"),
        "n_dup_lines": let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    })
    for name in ("n_words", "word_chars", "n_repeat_words"):
        added = added.withColumn(name, F.col("measured")[name])
    known_script = 2 * count_of(text, OTHER_SCRIPTS) <= F.col("word_chars")
    added = added.withColumn("word_distance", F.when(known_script, F.col("measured.compared.distance")))
    distance = character_distance(text, F.col("n_symbols"), F.col("word_chars"), F.col("measured.compared.characters"))
    added = added.withColumn("character_distance", F.when(F.length(text) >= LEAST_CHARACTERS, distance))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    near = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return added.drop("measured").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & near)
