"""Pseudonymize documents by replacing PII with surrogates."""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerwood.llm.columns import (
    ROW_COLUMN,
    document_key,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ledgerwood.llm.pii import entities
from ledgerwood.llm.pii.names import (
    learn_lexicon,
    filter_name_words,
    explode_name_words,
)
from ledgerwood.llm.pii.surrogates import assign_surrogates
from ledgerwood.llm.staging import stage, stage_result
from ledgerwood.operators.joins import skew_join

_SURROGATES_SCHEMA = "array<struct<kind: string, surrogate: string>>"


def pseudonymize(
    docs: DataFrame, key: str | None = None, names: DataFrame | None = None
) -> DataFrame:
    """Replace PII in ``text`` and list the inserted values and their kinds in ``surrogates``.

    Detects email, IP and street addresses; phone, IBAN, social security and card numbers (cards
    only if grouped or with a valid check digit); access keys; labeled birth dates; and full names,
    along with their other mentions in the same text. Names are learned from the corpus and from the
    optional ``names`` table, which has ``name`` and ``gender`` columns (null gender for a surname).

    Each entity maps to one unique surrogate across the corpus, however it is formatted. Surrogates
    preserve format and script, and birth dates keep their year unless they fall on a leap day.
    Names keep the gender indicated by a name list, a title or their ending.

    A value labeled password, passwd or secret is replaced regardless of length, up to its closing
    quote or the next whitespace, unless "secret:" is followed by prose. The labels token and key,
    and unlabeled well-known key prefixes, only match values of at least 16 characters.

    The same ``key`` yields the same surrogates across corpora, except on collisions. Keep it
    secret, and note that its digest, which is equally sensitive, appears in query plans. The
    default key is a digest of all detected PII, so deriving it requires the original corpus.

    All rows are preserved, including duplicates, and empty input gives empty output. Texts are
    scanned in full regardless of length. Null texts and texts without PII are unchanged.
    """
    text = col(ROW_COLUMN)["text"].cast("string")

    def apply_mention_pattern(func: Callable[[Column], Column]) -> Column:
        with_words, without_words = (
            func(lit(entities.build_mention_pattern(flag))) for flag in (True, False)
        )
        return when(size("runs") > 0, with_words).otherwise(without_words)

    runs = array_distinct(
        regexp_extract_all(text_or_empty(), lit(entities.NAME_RUN), 0)
    )
    matches = apply_mention_pattern(
        lambda pattern: regexp_extract_all(text, pattern, 0)
    )
    packed_docs = stage(
        pack_columns(docs, key=document_key(), runs=runs).withColumn(
            "mentions", matches
        )
    )
    has_mentions = coalesce(array_size("mentions"), lit(0)) > 0

    def build_surrogates() -> DataFrame:
        ambiguous = apply_mention_pattern(
            lambda pattern: regexp_extract_all(text, pattern, 1)
        ).alias("doubts")
        exploded = posexplode(arrays_zip("mentions", ambiguous)).alias("place", "found")
        mentions = (
            packed_docs.filter(has_mentions)
            .select("key", exploded)
            .selectExpr(
                "key",
                "place",
                "found.mentions AS mention",
                "found.doubts = '' AS is_sure",
            )
        )
        candidates = packed_docs.select("key", explode("runs").alias("run"))
        words = stage(explode_name_words(candidates))
        lexicon = stage(
            learn_lexicon(packed_docs.select(text.alias("text")), words, names)
        )
        candidates = candidates.select("key", xxhash64("run").alias("run_id"))
        name_lemmas = skew_join(candidates, filter_name_words(words, lexicon), "run_id")
        return _collect_document_surrogates(
            stage(_classify_mentions(mentions, name_lemmas, lexicon)), lexicon, key
        )

    gaps = apply_mention_pattern(lambda pattern: split(text, pattern))
    segments = zip_with(
        gaps,
        "surrogates.surrogate",
        lambda gap, surrogate: concat_ws("", gap, surrogate),
    )
    rewritten_docs = unpack_columns(
        skew_join(
            packed_docs.filter(has_mentions), stage_result(build_surrogates), "key"
        ),
        text=array_join(segments, ""),
        surrogates=F.filter("surrogates", lambda entry: entry.kind.isNotNull()),
    )
    unchanged_docs = unpack_columns(
        packed_docs.filter(~has_mentions),
        text=text,
        surrogates=array().cast(_SURROGATES_SCHEMA),
    )
    return rewritten_docs.union(unchanged_docs)


def _classify_mentions(
    mentions: DataFrame, name_lemmas: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Add each mention's ``kind`` and ``gender``. Both are null for non-PII words and numbers."""
    mention = col("mention")
    name_lemmas = skew_join(
        name_lemmas.select("key", "lemma").distinct(), lexicon, "lemma"
    )
    mentions = mentions.distinct().withColumn("lemma", entities.lemmatize(mention))
    pattern_kind = when(
        col("is_sure") | entities.is_card_number(mention),
        entities.classify_mention(mention),
    )
    return mentions.join(name_lemmas, ["key", "lemma"], "left").select(
        "key",
        "place",
        "mention",
        "gender",
        coalesce("kind", pattern_kind).alias("kind"),
    )


def _collect_document_surrogates(
    mentions: DataFrame, lexicon: DataFrame, key: str | None
) -> DataFrame:
    mention, kind = col("mention"), col("kind")
    surface_forms = (
        mentions.select("mention", "kind", "gender").filter(kind.isNotNull()).distinct()
    )
    surface_forms = stage(
        surface_forms.withColumn("identity", entities.normalize_mention(mention, kind))
    )
    if key is None:
        digests = (xxhash64(sha2(mention, 256), lit(salt)) for salt in range(4))
        key = str(tuple(surface_forms.agg(*map(bit_xor, digests)).first()))

    distinct_entities = surface_forms.drop("mention").distinct()
    used_lemmas = lexicon.filter("in_use").select("lemma")
    assignments = assign_surrogates(
        distinct_entities, sha256(key.encode()).hexdigest(), reserved=used_lemmas
    )
    formatted = entities.restore_mention_format(
        mention, kind, col("identity"), col("surrogate")
    )
    replacements = surface_forms.join(assignments, ["kind", "identity"])
    replacements = replacements.select("mention", "kind", formatted.alias("surrogate"))
    entry = struct("place", "kind", coalesce("surrogate", "mention").alias("surrogate"))
    sorted_entries = sort_array(collect_list(entry))
    return (
        skew_join(mentions, replacements, ["mention", "kind"], "left")
        .groupBy("key")
        .agg(
            transform(sorted_entries, lambda x: x.dropFields("place")).alias(
                "surrogates"
            )
        )
    )
