"""Replacing personal data and secrets in texts by keyed stand-ins of the same type and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.storage import materialize, with_results

#: Titles that announce a person's name and tell the gender that the name shows.
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "госпожа")
#: Titles that announce a name of either gender.
OTHER_TITLES = ("Dr", "Doctor", "Prof", "Professor")
#: Syllables of made-up names by script.
SYLLABLES = {"latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"),
             "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "же", "зи", "лу")}
#: Letters that replace letters, by script.
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзийклмнопрстуфхцчшщэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}

#: What announces a secret: its key, or the word "Bearer" before a token of 16 characters or more with a digit.
SECRET = (r"(?i:(?<![\p{L}\p{N}])(?:(?:token|secret(?:[_-]?key)?|password|passphrase|passwd|pwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
          r"|bearer\s{1,3}(?=[\w.~+/-]{16})(?=[^\s\d]{0,64}\d)))")
TITLE = rf"\b(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.?\s"
#: One capitalised word of a name, without a possessive ending, and what may stand before it: initials and particles.
WORD = r"\p{Lu}(?:['’]\p{L}{3,}+|\p{L}++)"
BEFORE = r"(?:(?:\p{Lu}\.|van|von|de|der|den|da|di|del|la|du|bin|al|el)\s){0,3}+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: An IPv6 address in full or with one gap; one with a gap must start like a public or local address, as a::b may be code.
GROUP = "[0-9A-Fa-f]{1,4}"
ADDRESS6 = rf"(?<![\p{{L}}\p{{N}}:])(?:(?:{GROUP}:){{7}}{GROUP}|(?=[23fF][0-9A-Fa-f]{{3}}:)(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])"
#: The id of a cloud access key, which is found without a word that announces it.
KEY_ID = r"(?<![\p{L}\p{N}])A[KS]IA[A-Z2-7]{16}(?![\p{L}\p{N}])"
#: What counts as personal data or a secret. Every repeated part is possessive or short, so long texts take linear time.
ENTITY = "|".join((
    rf"{SECRET}[\p{{L}}\p{{N}}_./+~-]{{4,}}+",
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
    rf"(?<![\p{{N}}.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    ADDRESS6,
    KEY_ID,
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\b\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",
    r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    rf"{TITLE}{BEFORE}{WORD}(?:[\s-]{BEFORE}{WORD})*+"))
#: The part of an entity that stays: the key of a secret or the title of a person.
LEAD = rf"^(?:{SECRET}|{TITLE})"


def _pick(choices, seed: Column, at) -> Column:
    """One of the choices, decided by the seed and the position ``at``."""
    return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(F.xxhash64(seed, at), F.lit(len(choices))) + 1).cast("int"))


def _joined(parts: Column, between: Column) -> Column:
    """The parts with the texts ``between`` them, which are one fewer."""
    return F.array_join(F.zip_with(parts, between, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _same_letters(text: Column, seed: Column) -> Column:
    """Every digit and letter replaced by one of the same kind, script and case; hexadecimal text stays so."""
    hexadecimal = text.rlike("^[0-9a-fA-F:]+$")

    def other(char, at):
        low = F.lower(char)
        letter = F.when(hexadecimal, _pick("abcdef", seed, at)).when(low.rlike(r"\p{IsCyrillic}"), _pick(LETTERS["cyrillic"], seed, at)) \
            .when(low.rlike(r"\p{IsGreek}"), _pick(LETTERS["greek"], seed, at)).otherwise(_pick(LETTERS["latin"], seed, at))
        return F.when(char.rlike(r"\p{N}"), _pick("0123456789", seed, at)) \
            .when(char.rlike(r"\p{L}"), F.when(low != char, F.upper(letter)).otherwise(letter)).otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), other), "")


def _same_layout(text: Column, seed: Column, places: Column) -> Column:
    """The last ``places`` digits replaced, counted from the right, so that other layouts of a number agree."""
    digits = F.length(F.regexp_replace(text, r"\D", ""))

    def step(done, char):
        left = done["left"]
        digit = char.rlike(r"\d")
        return F.struct(F.concat(done["out"], F.when(digit & (left <= places), _pick("0123456789", seed, left)).otherwise(char)).alias("out"),
                        F.when(digit, left - 1).otherwise(left).alias("left"))
    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("out"), digits.alias("left")), step)["out"]


def _name(text: Column, title: Column, seed_of) -> Column:
    """Names built from syllables of the script, with endings that show the gender of the title; a word always gives the same one."""
    words = F.split(text, r"[\s-]")
    female = title.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})\b")

    def one(word, at):
        given, seed = (at == 0) & (F.size(words) > 1), seed_of(F.lower(word))
        built = {}
        for script, last, endings in (("latin", "", ("a", "n")), ("cyrillic", "ов", ("а", "н"))):
            stem = F.concat(*[_pick(SYLLABLES[script], seed, F.lit(i)) for i in range(4)])
            gendered = F.when(female, endings[0]).otherwise(endings[1])
            surname = F.concat(stem, F.lit(last), F.when(female & F.lit(bool(last)), endings[0]).otherwise(""))
            built[script] = F.initcap(F.when(given, F.concat(stem, gendered)).otherwise(surname))
        name = F.when(word.rlike(r"\p{IsCyrillic}"), built["cyrillic"]).otherwise(built["latin"])
        return F.when(F.endswith(word, F.lit(".")), F.concat(F.left(name, F.lit(1)), F.lit("."))).otherwise(name)
    return _joined(F.transform(words, one), F.regexp_extract_all(text, F.lit(r"[\s-]"), F.lit(0)))


def _parts(entity: Column) -> dict[str, Column]:
    """The lead of an entity that stays, its type, and its core: the same for all spellings of one thing."""
    lead = F.regexp_extract(entity, LEAD, 0)
    value = F.substring(entity, F.length(lead) + 1, F.length(entity))
    digits = F.regexp_replace(value, r"\D", "")
    kind = F.when(lead.rlike(f"^{TITLE}"), "name").when((lead != "") | value.rlike(f"^{KEY_ID}$"), "secret").when(F.contains(value, F.lit("@")), "email") \
        .when(value.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$"), "address") \
        .when(value.rlike(f"^{ADDRESS6}$"), "address6").when(value.rlike(r"^[+(]|^\d{3}[.-]\d{3}[ .-]"), "phone").otherwise("number")
    core = F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind == "number", digits).otherwise(F.lower(value))
    return {"lead": lead, "value": value, "kind": kind, "core": core}


def _stand_in(part: dict[str, Column], attempt: Column, key: str) -> Column:
    """The replacement of an entity's value. Later attempts give others, from the third on also longer ones where the format allows."""
    kind, value, core = part["kind"], part["value"], part["core"]

    def seed_of(text):
        return F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), text), 256)

    seed = seed_of(core)
    longer = F.substring(seed, F.lit(1), F.greatest(attempt - 1, F.lit(0)))
    user, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    site = F.substring(host, F.lit(1), F.length(host) - F.length(F.substring_index(host, ".", -1)))
    known_site = F.sha2(F.concat_ws("|", F.lit(key), F.lower(host)), 256)
    return F.when(kind == "secret", F.concat(_same_letters(value, seed), longer)) \
        .when(kind == "email", F.concat(_same_letters(user, seed), longer, F.lit("@"), _same_letters(site, known_site), F.lit("example"))) \
        .when(kind == "address", F.concat_ws(".", *[F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(256)).cast("string") for i in range(4)])) \
        .when(kind == "address6", _same_letters(value, seed)) \
        .when(kind == "name", _name(value, part["lead"], seed_of)) \
        .otherwise(_same_layout(value, seed, F.when(kind == "phone", 10).otherwise(99)))


def _later_attempts(things: DataFrame, key: str) -> DataFrame:
    """``kind``, ``core`` and ``attempt`` of the things whose first stand-in is that of another one or occurs in the corpus."""
    original = things.select(F.col("kind").alias("own_kind"), F.col("core").alias("own_core"))
    things = things.withColumn("attempt", F.lit(0))
    while True:
        part = {name: F.col(name) for name in ("kind", "core")} | {"value": F.col("core"), "lead": F.col("title")}
        made = materialize(things.withColumn("stand_in", F.lower(_stand_in(part, F.col("attempt"), key))), "stand-ins")
        first = made.groupBy(F.col("kind").alias("own_kind"), F.col("stand_in").alias("own_core")) \
            .agg(F.min(F.struct("attempt", "core")).alias("first"), F.count("*").alias("n"))
        taken = first.where("n > 1").unionByName(original.join(first, ["own_kind", "own_core"]).withColumn("first", F.lit(None)))
        losers = made.join(taken, (F.col("kind") == F.col("own_kind")) & (F.col("stand_in") == F.col("own_core"))) \
            .where(~F.struct("attempt", "core").eqNullSafe(F.col("first"))).select("kind", "core").distinct().withColumn("again", F.lit(1))
        losers = materialize(losers, "losers")
        if losers.isEmpty():
            return made.where("attempt > 0").select("kind", "core", "attempt")
        things = made.join(losers, ["kind", "core"], "left") \
            .select("kind", "core", "title", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Documents whose texts hold stand-ins for e-mail and network addresses, phone, card, bank account and social
    security numbers, secrets that follow their key (``token = ...``, ``"client_secret": "..."``) or the word ``Bearer``, ids of
    cloud access keys, and names that follow a title.
    The words of such a name are replaced wherever else they stand capitalised in the same document.

    A stand-in has the type, format, case and script of what it replaces, and names keep the gender of
    the title. ``key`` decides all of them: whoever lacks it cannot tell the originals. The same thing gets
    the same stand-in in every document and spelling, and different things get different ones, none of
    which occurs in the corpus; the things whose first choice is taken get a later one.

    Returns the input's columns with ``text`` rewritten, and ``n_replaced``, which replaces an input column
    of that name. All else in a text stays as it is. NULL texts stay NULL.
    """
    entities = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    found = materialize(documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.array_distinct(entities).alias("entities"))
                        .where(F.size("entities") > 0), "entities")
    each = found.withColumn("entity", F.explode("entities")).withColumn("part", F.struct(
        *[column.alias(name) for name, column in _parts(F.col("entity")).items()]))
    things = each.groupBy("part.kind", "part.core").agg(F.min("part.lead").alias("title"))
    later = _later_attempts(things, key)
    moved = each.select("doc_id", "text_key", "part.kind", "part.core").join(later, ["kind", "core"]) \
        .groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text")) \
        .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "core"), "attempt"))).alias("attempts"))

    whole = documents.select(F.struct("*").alias("input")) \
        .join(moved, F.col("input.doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("input.text") == F.col("of_text")), "left")

    def replaced(entity):
        part = _parts(entity)
        attempt = F.coalesce(F.element_at("attempts", F.concat_ws("|", part["kind"], part["core"])), F.lit(0))
        return F.concat(part["lead"], _stand_in(part, attempt, key))

    text = F.col("input.text")
    whole = whole.withColumn("inside", F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    whole = whole.withColumn("stand_ins", F.transform("inside", replaced))
    named = F.filter(F.arrays_zip("inside", "stand_ins"), lambda pair: pair["inside"].rlike(f"^{TITLE}"))
    whole = whole.withColumn("names", F.flatten(F.transform(named, lambda pair: F.arrays_zip(*[
        F.split(F.regexp_replace(pair[side], f"^{TITLE}", ""), r"[\s-]").alias(side) for side in ("inside", "stand_ins")]))))
    whole = whole.withColumn("known", F.col("names.inside")).withColumn("new", F.col("names.stand_ins"))
    mention = rf"(?<![\p{{L}}\p{{N}}]){WORD}(?![\p{{L}}\p{{N}}])"

    def words(rest):
        return F.regexp_extract_all(rest, F.lit(mention), F.lit(0))

    def renamed(rest):
        return _joined(F.split(rest, mention, -1), F.transform(
            words(rest), lambda word: F.coalesce(F.get("new", (F.array_position("known", word) - 1).cast("int")), word)))

    rest = F.split(text, ENTITY, -1)
    mentions = F.size(F.filter(F.flatten(F.transform(rest, words)), lambda word: F.array_contains("known", word)))
    return with_results(whole, documents.columns, {
        "text": F.when(F.size("known") > 0, _joined(F.transform(rest, renamed), F.col("stand_ins")))
        .when(F.size("inside") > 0, _joined(rest, F.col("stand_ins"))).otherwise(text),
        "n_replaced": (F.greatest(F.size("inside"), F.lit(0)) + F.when(F.size("known") > 0, mentions).otherwise(0)).cast("long")})
