"""Replacing personal data by keyed surrogates of the same kind and form.

Addresses, numbers, secrets and titled names are found by patterns. Each
distinct entity gets one surrogate from a secret key: digits become digits and
letters become letters of the same script and case, while separators and the known
prefixes of secrets stay. Names are found by their titles, which stay as well. Each
word of a name is replaced by itself, with syllables of its script and the ending that
fits the title's gender, so a person keeps the surname whether the first name is given
or not. Where a text has a full name with a title, it is replaced without one, too.
Spellings that differ only in case or separators are one entity, so references stay
consistent over the whole corpus. Only the dots of addresses count, as 10.1.11.1 and
10.11.1.1 are two hosts.

Dates, lists of years, ISBNs and plain figures are no personal data: a number counts
if it is written like a card or phone number, with their groups or a leading plus, or
has 15 to 19 digits in a row.

Surrogates are checked for collisions: two entities never share one, and none
equals an entity found in the corpus. Entities that collide draw again, at last
from longer surrogates, so that each one finds a free one.

Only Spark SQL expressions are used. Only distinct entities are joined and
grouped, so a text copied many times is analysed as one.

Defined results: a null text stays null; a text without entities stays as it is;
all other columns pass through, whatever their names, and repeated rows and ids keep
their own texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.scratch import Scratch

MALE = r"Mr|Sir|Herr|Monsieur|Señor|Господин"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
NEUTRAL = r"Dr|Prof"
TITLE = rf"(?:{MALE}|{FEMALE}|{NEUTRAL})\.? "
ADDRESS = r"(?=\d)(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
NUMBERS = [
    r"\d{15,19}",
    r"(?!(?:1\d|20)\d\d[ -](?:1\d|20)\d\d[ -])\d{4}(?:[ -]\d{4}){3}",
    r"\d{4}[ -]\d{6}[ -]\d{5}",
    r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"0\d(?:[ .-]\d\d){4}",
    r"\d{1,3}(?:\.\d{2,3}){4,5}",
]
"""Shapes of card, phone and tax numbers that end where the shape ends, whatever number follows.

Four groups that begin like two years are none of them.
"""
PREFIX = r"(?i:AKIA|ghp_|sk-(?:proj-)?)"
KINDS = {
    "email": r"[\p{L}0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+",
    "address": ADDRESS,
    "secret": r"(?=[0-9a-zA-Z])(?<![\p{L}\d])(?:[0-9a-fA-F]{32,128}"
              rf"|{PREFIX}[A-Za-z0-9]{{16,64}})(?![\p{{L}}\d])",
    # International numbers go on over separators, but not into an address.
    "number": rf"(?=[+(\d])(?<![\p{{L}}\d])(?:(?:{'|'.join(NUMBERS)})(?![\p{{L}}\d]|[.-]\d)"
              rf"|\+\(?\d(?:[ ().-]{{0,2}}(?!{ADDRESS})\d){{8,18}}(?![\p{{L}}\d]))",
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}}){TITLE}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
"""Patterns by kind, in the order in which they are tried at each place.

Most look at the next character first, which rules most places out cheaply.
"""

ANY = "|".join(KINDS.values())
DIGITS, LATIN = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {"[0-9]": DIGITS, r"\p{IsLatin}": LATIN,
             r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
             r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
             r"\p{IsHan}": "一中人大天小山川心文日月木林水火田石花金雨風馬高",
             r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
             r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
             r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조",
             r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
             r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
             r"\p{IsDevanagari}": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
             r"\p{IsThai}": "กขคงจฉชซญดตถทธนบปผพฟมยรลวสหอ",
             r"\p{L}": LATIN}
"""Characters to draw from, by the characters they replace; the last serves all other scripts."""
REDRAWS = 3
"""Turns in which surrogates keep their length; each later one adds a digit."""
SYLLABLES = {"latin": ["bar", "cor", "dal", "fen", "gar", "hol", "kin", "lam", "mor", "nel", "par",
                       "ran", "sel", "tor", "ven", "wil"],
             "cyrillic": ["бар", "вол", "гор", "дан", "зор", "кам", "лес", "мир", "нов", "пет",
                          "род", "сав", "тих", "фед", "чер", "шум"]}


def entities_of(text: Column) -> Column:
    """All entities of a text in order."""
    return F.regexp_extract_all(text, F.lit(ANY), 0)


def kind_of(entity: Column) -> Column:
    found = F.when(entity.rlike(f"^(?:{KINDS['email']})$"), "email")
    for kind in ("address", "secret", "number"):
        found = found.when(entity.rlike(f"^(?:{KINDS[kind]})$"), kind)
    return found.otherwise("name")


def core_of(text: Column, kind: Column) -> Column:
    """What tells entities of a kind apart: lower-cased letters and digits, and places of parts."""
    return F.when(kind == "address", text).otherwise(
        F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", ""))


def after_prefix(entity: Column) -> Column:
    """A secret without its known prefix, and any other entity as it is."""
    return F.regexp_replace(entity, f"^{PREFIX}(?=[A-Za-z0-9]{{16,64}}$)", "")


def parts_of(entity: Column, kind: Column) -> Column:
    """The parts that get surrogates of their own, ``kind, core``: the words of a name, or the whole."""
    gender = F.when(entity.rlike(rf"^(?:{FEMALE})\b"), "woman").when(
        entity.rlike(rf"^(?:{MALE})\b"), "man").otherwise("person")
    words = F.split(F.regexp_replace(entity, f"^{TITLE}", ""), " ")
    whole = F.struct(kind.alias("kind"), core_of(after_prefix(entity), kind).alias("core"))
    return F.when(kind == "name", F.transform(words, lambda word: F.struct(
        gender.alias("kind"), F.lower(word).alias("core")))).otherwise(F.array(whole))


def drawn(seed: Column, place: Column, choices: Column, count: int) -> Column:
    """The choice that the keyed digest makes for one place."""
    digest = F.conv(F.substring(F.sha2(F.concat_ws("/", seed, place).cast("binary"), 256), 1, 8),
                    16, 10).cast("long")
    return F.get(choices, (digest % count).cast("int"))


def draw_core(core: Column, seed: Column, turn: int) -> Column:
    """A keyed character of the same script for each character of ``core``, then added digits."""

    hexadecimal = core.rlike("^[0-9a-f]{32,}$")

    def one(char: Column, place: Column) -> Column:
        new = F.when(hexadecimal & char.rlike("[a-f]"), drawn(
            seed, place, F.array(*map(F.lit, "abcdef")), 6))
        for replaced, letters in ALPHABETS.items():
            choice = drawn(seed, place, F.array(*map(F.lit, letters)), len(letters))
            new = new.when(char.rlike(f"^{replaced}$"), choice)
        return new.otherwise(char)

    digits = F.array(*map(F.lit, DIGITS))
    added = [drawn(seed, F.lit(f"+{k}"), digits, 10) for k in range(turn + 1 - REDRAWS)]
    own = F.transform(F.split(core, ""), one)
    return F.concat(own, F.array(*added)) if added else own


def draw_address(seed: Column, turn: int) -> Column:
    """A private address; late turns draw parts above 255, which no host can have."""
    private = turn < REDRAWS
    choices = [F.lit(str(k)) for k in (range(256) if private else range(256, 1000))]
    parts = F.transform(F.array(*map(F.lit, range(3 if private else 4))), lambda i: drawn(
        seed, i, F.array(*choices), len(choices)))
    return F.concat(F.lit("10." if private else ""), F.array_join(parts, "."))


def lay_out(entity: Column, core: Column) -> Column:
    """Put the characters of ``core`` into the places of the entity's letters and digits.

    Characters without a place follow at the end.
    """

    def step(state: Column, char: Column) -> Column:
        new = F.get(core, state["used"])
        filled = char.rlike(r"^[\p{L}\p{N}]$")
        new = F.when(char.rlike(r"^\p{Lu}$"), F.upper(new)).otherwise(new)
        return F.struct(F.concat(state["text"], F.when(filled, new).otherwise(char)).alias("text"),
                        (state["used"] + filled.cast("int")).alias("used"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(entity, ""), start, step, lambda state: F.concat(
        state["text"], F.array_join(F.slice(core, state["used"] + 1, F.size(core)), "")))


def draw_word(core: Column, kind: Column, seed: Column, turn: int) -> Column:
    """A new word for one of a name; each further turn adds a syllable."""
    def syllables(script: str) -> Column:
        choices = F.array(*map(F.lit, SYLLABLES[script]))
        return F.concat(*(drawn(seed, F.lit(f"-{k}"), choices, 16) for k in range(2 + turn)))

    slavic = F.when(kind == "woman", "ова").when(kind == "man", "ов").otherwise("енко")
    latin = F.when(kind == "woman", "a").when(kind == "man", "o").otherwise("en")
    return F.initcap(F.when(core.rlike(r"\p{IsCyrillic}"), F.concat(syllables("cyrillic"), slavic))
                     .otherwise(F.concat(syllables("latin"), latin)))


def surrogate_table(found: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """``entity, surrogate`` for distinct entities, free of collisions."""
    known = scratch.save(found.select("entity", F.posexplode(parts_of(
        F.col("entity"), kind_of(F.col("entity")))).alias("place", "part"))
        .select("entity", "place", "part.*"), "entities")
    open_cores = known.select("kind", "core").distinct()
    is_word = F.col("kind").isin("man", "woman", "person")
    taken, turn = None, 0
    while True:
        seed = F.concat_ws("/", F.lit(key), F.lit(str(turn)), "kind", "core")
        new = open_cores.withColumn("drawn", F.when(F.col("kind") == "address", F.array(
            draw_address(seed, turn))).when(is_word, F.array(
                draw_word(F.col("core"), F.col("kind"), seed, turn))).otherwise(
                    draw_core(F.col("core"), seed, turn)))
        new = new.withColumn("flat", core_of(F.array_join("drawn", ""), F.col("kind")))
        # The least entity keeps a surrogate; one that names a real entity is kept by nobody.
        owners = new.groupBy("kind", "flat").agg(F.min("core").alias("owner"))
        used = known.select("kind", F.col("core").alias("flat"))
        if taken is not None:
            used = used.unionByName(taken.select("kind", "flat"))
        free = owners.join(used.distinct(), ["kind", "flat"], "left_anti")
        turn += 1
        marked = scratch.save(new.join(free, ["kind", "flat"], "left").withColumn(
            "kept", F.coalesce(F.col("owner") == F.col("core"), F.lit(False))), f"turn-{turn}")
        kept = marked.where("kept").select("kind", "core", "drawn", "flat")
        taken = kept if taken is None else taken.unionByName(kept)
        open_cores = marked.where("not kept").select("kind", "core")
        if open_cores.isEmpty():
            break
    rest = after_prefix(F.col("entity"))
    prefix = F.substring("entity", F.lit(1), F.length("entity") - F.length(rest))
    title = F.regexp_extract("entity", f"^{TITLE}", 0)
    shown = F.when(is_word | (F.col("kind") == "address"), F.col("drawn")[0]).otherwise(
        F.concat(prefix, lay_out(rest, F.col("drawn"))))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
        "place", shown.alias("shown")))), lambda part: part["shown"]), " ")
    return scratch.save(known.join(taken, ["kind", "core"]).groupBy("entity").agg(
        whole.alias("shown")).select("entity", F.concat(title, "shown").alias("surrogate")), "surrogates")


def replace_entities(documents: DataFrame, key: str, scratch: Scratch,
                     column: str = "text") -> DataFrame:
    """Replace all entities in ``column``; the other columns and all rows stay."""
    others = [F.col(f"`{name}`") for name in documents.columns if name != column]
    text = F.col("text")
    marked = documents.select(F.struct(F.lit(0).alias("_"), *others).alias("row"),
                              F.col(f"`{column}`").alias("text")).withColumn("found", entities_of(text))
    listed = (marked.where(F.size("found") > 0)
              .select(F.explode(F.array_distinct("found")).alias("entity")).distinct())
    surrogates = surrogate_table(listed, key, scratch)
    mark = F.md5(text.cast("binary"))
    replaced = (marked.where(F.size("found") > 0).groupBy(mark.alias("mark"))
                .agg(F.first("found").alias("found"))
                .select("mark", F.explode(F.array_distinct("found")).alias("entity"))
                .join(surrogates, "entity").groupBy("mark")
                .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate")))
                     .alias("new")))
    # Texts without entities get marks of their own, so that they spread over all tasks.
    marked = marked.withColumn("mark", F.when(F.size("found") > 0, mark).otherwise(
        F.concat(F.lit("-"), F.xxhash64(text, F.monotonically_increasing_id()).cast("string"))))
    full_name = rf"^{TITLE}(\S+ \S+)$"
    names = F.transform(F.filter(F.map_entries("new"), lambda e: e["key"].rlike(full_name)),
                        lambda e: F.struct(*(F.regexp_extract(e[side], full_name, 1).alias(side)
                                             for side in ("key", "value"))))
    result = marked.join(replaced, "mark", "left").withColumn("names", names)

    def untitled(gap: Column) -> Column:
        return F.aggregate("names", gap, lambda rest, name: F.regexp_replace(
            rest, F.concat(F.lit(r"(?<!\p{L})\Q"), name["key"], F.lit(r"\E(?!\p{L})")), name["value"]))

    gaps = F.split(text, ANY, -1)
    whole = F.array_join(F.zip_with(gaps, F.col("found"), lambda gap, entity: F.concat(
        untitled(gap), F.coalesce(F.element_at("new", entity), F.lit("")))), "")
    return result.select(*(
        F.when(F.size("found") > 0, whole).otherwise(text).alias(column) if name == column
        else F.col("row").getField(name).alias(name) for name in documents.columns))
