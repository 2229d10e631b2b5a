"""Synthetic text with labelled PII spans, used to train the default tagger. All values are fake.

Format placeholders: ``#`` is a digit, ``%`` a hexadecimal digit, ``*`` a letter or digit, ``?`` a letter,
``!`` an uppercase letter, ``~`` a lowercase word and ``^`` a capitalised word.
"""

import random
import string
from collections.abc import Iterator

from casario.llm.pii_patterns import Span
from casario.llm.pii_tagger import LabelledText

_TITLES = (
    "Mr.|Mr|Mrs.|Mrs|Ms|Ms.|Miss|Dr.|Dr|Prof.|Professor|Sr.|Sra.|Mme|Herr|Frau".split(
        "|"
    )
)
_PHONE_TEMPLATES = (
    "call {}",
    "Call us on {}",
    "call me at {}",
    "Tel: {}",
    "Tel. {}",
    "phone {}",
    "Phone: {}",
    "Telephone: {}",
    "phone number is {}",
    "mobile {}",
    "Mobile: {}",
    "Fax: {}",
    "cell {}",
    "Telefon {}",
    "telefone: {}",
    "WhatsApp {}",
)
_SECRET_TEMPLATES = (
    'token = "{}"',
    "token: {}",
    "token={}",
    "api_key={}",
    "API key {}",
    'API_KEY = "{}"',
    '"secret": "{}"',
    "secret = '{}'",
    "client_secret: {}",
    "Bearer {}",
    "access key is {}",
    'TOKEN = "{}"',
    "apikey: '{}'",
)

# Each entry is (kind, context templates, value formats). A kind of None marks negative (non-PII) examples.
_VALUE_SPECS = (
    (
        "account",
        ("{}", "{}", "{}", "card {}", "card number: {}", "Visa {}", "account {}"),
        (
            "#" * 16,
            "#" * 16,
            "#" * 16,
            "#" * 15,
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
    ),
    (
        "account",
        ("{}", "IBAN {}", "IBAN: {}", "account {}"),
        (
            "!!## #### #### #### #### ##",
            "!!## #### #### #### #### #### #",
            "!!## #### #### #### #### ####",
            "!!## !!!! #### #### #### ##",
            "!!## !!!! #### #### ##",
            "!!" + "#" * 20,
            "!!" + "#" * 25,
            "!!##!!!!" + "#" * 14,
        ),
    ),
    (
        "account",
        ("account number {}", "account no. {}", "Account: {}"),
        ("#" * 8, "#" * 10, "#" * 12),
    ),
    (
        "device",
        ("{}", "{}", "from {}", "address {}", "host={}"),
        (
            "1##.##.1##.##",
            "##.1##.#.2##",
            "1##.1##.#.#",
            "2##.1##.2##.1##",
            "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%%:%%%%:%%%%",
            "%#:%%:%%:%%:%%:%%",
            "%%:%%:%%:%%:%%:%%",
        ),
    ),
    ("identity", ("{}", "SSN {}", "social security number {}"), ("###-##-####",) * 3),
    (
        "identity",
        (
            "passport {}",
            "passport number: {}",
            "passport no. {}",
            "tax number {}",
            "tax ID {}",
            "SSN: {}",
            "NIF {}",
        ),
        ("#" * 9, "!########", "!!#######"),
    ),
    (
        "mailbox",
        ("{}", "{}", "write to {}", "email: {}", "<{}>", "mailto:{}"),
        (
            "~@~.com",
            "~.~@~.org",
            "~.##@~#.~.com",
            "~_~##@~.co.uk",
            "^.^@~-~.net",
            "~ [at] ~ [dot] com",
            "~.~ (at) ~ (dot) org",
            "~## [at] ~.net",
            "~[at]~.com",
            "~(at)~(dot)org",
            "~ [at] ~ [dot] ~",
            "~ (at) ~.~",
        ),
    ),
    (
        "person",
        (
            *(f"{title} {{}}" for title in _TITLES),
            "Dear {},",
            "Dear {},",
            "my name is {}",
            "Name: {}",
            "Regards, {}",
        ),
        ("^", "^", "^ ^", "^ ^", "^ ^", "^ ^ ^", "^ ^-^", "^ !. ^"),
    ),
    (
        "secret",
        _SECRET_TEMPLATES,
        (
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "*" * 20,
            "*" * 24,
            "*" * 40,
            "?" * 24,
            "?" * 36,
            "*" * 12 + "-" + "*" * 20,
            "eyJ" + "*" * 20 + "." + "*" * 30 + "." + "*" * 30,
        ),
    ),
    (
        "secret",
        ("{}", '"{}"', "key {}"),
        ("sk-" + "*" * 32, "ghp_" + "*" * 36, "AKIA#!!!!#!!!!!#!!!!"),
    ),
    ("secret", ('"{}"', "= '{}'"), ("%" * 40,)),
    (
        "secret",
        (
            "password: {}",
            'password = "{}"',
            "password is {}",
            "pwd={}",
            "Password {}",
            "passwd: {}",
        ),
        ("~~##", "^####", "#*********", "^#~#", "~#"),
    ),
    (
        "telephone",
        ("{}", "{}", "{}", "{}", *_PHONE_TEMPLATES[:6]),
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+### ### ### ###",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
            "1-###-###-####",
        ),
    ),
    (
        "telephone",
        _PHONE_TEMPLATES,
        (
            "### ### ###",
            "### ### ####",
            "###-####",
            "#" * 9,
            "#" * 10,
            "0#### ######",
            "## ### ## ##",
            "0## #######",
        ),
    ),
    (
        None,
        (
            "{}",
            "{}",
            "in {}",
            "on {}",
            "is {}",
            "at {}",
            "({})",
            "page {}",
            "about {}",
            '"{}"',
            "~ = {}",
            "^: {}",
        ),
        (
            "#",
            "##",
            "###",
            "19##",
            "20##",
            "#####",
            "######",
            "#.#",
            "#.##.#",
            "v#.#",
            "20##-##-##",
            "##/##/20##",
            "##.##.20##",
            "##:##",
            "##:##:##",
            "20##-##-## ##:##:##",
            "19##-20##",
            "$#,###.##",
            "#,###,###",
            "###.##",
            "# ## ###",
            "## ## ##",
            "19## 20## 20##",
            "###-###",
            "##km",
            "#x#",
            "~#",
            "~###",
            "~-##",
            "#th",
            "#.######",
            "###x###",
            "https://~.com/~/####",
            "~_~#.txt",
            "[##]",
            "@~",
            "1#########",
            "~## ~## ~##",
            "#.###############",
            "0.################",
            "##.##########",
            "#.####e-##",
            "-##.####, ##.####",
            "###,###,###,###",
            "0x%%%%%%%%",
            "## ### # #### ## ###",
            "### ## #### ### #",
            "##.# ##.# ###.# #.##",
            "### ### ### ### ###",
            "#### ## ####",
            "19##, 20##, 20##",
            "20##-##-##T##:##:##Z",
            "!!!-####",
            "!!####",
            "#.#.#",
            "########",
            "www.~.org",
            "~.~.~",
        ),
    ),
    (
        None,
        ("{}", "{}", "'{}'", "by {}", "~: {}"),
        (
            "+#",
            "+##.#",
            "+#.######",
            "U+00%%",
            "UTC+0#:00",
            "0b######",
            "~.~.~.~",
            "~.~['~']",
            "'~.~.com'.~('~')",
            "~.__~__.~",
            "#### # #### ### # # #### ####",
            "## ### #### #### # #####",
            "# #### ### #### #### ## ## ##",
        ),
    ),
    (
        None,
        ("version {}", "Version {}", "section {}", "build {}", "release {}"),
        ("#.#.#.#", "##.#.####.##", "#.#"),
    ),
    (
        None,
        ("{} people", "{} euros", "{} bytes", "{} km"),
        ("### ### ###", "## ### ###", "#########", "###.###.###"),
    ),
    (
        None,
        ("commit {}", "sha256: {}", "checksum {}", "md5 {}", "hash {}"),
        ("#" + "%" * 6, "%" * 32, "%" * 40, "%" * 64),
    ),
    (
        None,
        ("ISBN {}", "order {}", "invoice {}", "item {}"),
        ("978-#-###-#####-#", "978##########", "#" * 9, "A-####"),
    ),
    (
        None,
        ("Dear {},", "Dear {}"),
        (
            "Customer",
            "Customers",
            "Valued Customer",
            "Sir",
            "Sirs",
            "Madam",
            "Sir or Madam",
            "Team",
            "All",
            "Friend",
            "Friends",
            "Colleague",
            "Colleagues",
            "Reader",
            "Readers",
            "User",
            "Member",
            "Members",
            "Parents",
            "Editor",
        ),
    ),
    (None, ("Mr. {}", "Dear Mr. {}"), ("President", "Speaker", "Chairman")),
    (
        None,
        (
            "{}",
            "{}",
            "the {}",
            "password is {}",
            "token {}",
            "name is {}",
            "secret {}",
            "call {}",
            "key {}",
            "dear {}",
        ),
        ("~", "~ ~", "~_~", "~.~()", "~^^", "~(~)", "~-~", "~[~]", "~ at ~"),
    ),
    (
        None,
        ("token = {}", "password = {}", "secret: {}"),
        ("~_~()", "None", "~.~", "~^(~)", '""'),
    ),
    (
        None,
        ("{}", "the {}", "in {}", "by {}", "^: {}"),
        ("^", "^ ^", "^ ^ ^", "^ of ^", "!!!", "^^^", "^ ^ ^-^"),
    ),
)

_COMMON_WORDS = """
    the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they you
    were their one all we can her has there been if more when will would who so no number name time people use please de
    la que el en y los le et les des un une der die und das mit von zu não para com uma
""".split()
_ONSETS = "b c d f g h j k l m n p r s t v w z ch th st sch qu ñ ç".split() + [""] * 4
_RIMES = "a e i o u a e i o u an en er on in ou al es ing é ü ó".split()
_TRAILING_PUNCTUATION = ("", "", "", "", ".", ".", ",", ";", "!", "?", ")")
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_letters,
    "!": string.ascii_uppercase,
}


def _random_word(rng: random.Random) -> str:
    n_syllables = rng.choice((1, 2, 2, 2, 3, 3, 4)) if rng.random() < 0.98 else 8
    return "".join(rng.choice(_ONSETS) + rng.choice(_RIMES) for _ in range(n_syllables))


def _fill_placeholders(template: str, rng: random.Random) -> str:
    def expand_char(char: str) -> str:
        if char in "~^":
            return _random_word(rng) if char == "~" else _random_word(rng).capitalize()
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_char, template))


def _random_prose(rng: random.Random, is_sentence_start: bool, noise: str) -> str:
    """Generate a few random words, each followed by ``noise`` and whitespace. They may cross a sentence boundary."""
    text = ""
    for _ in range(rng.choice((0, 0, 1, 2, 3, 4, 6))):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.5 else _random_word(rng)
        punctuation = rng.choice(".,.,:") if rng.random() < 0.2 else ""
        text += (word.capitalize() if is_sentence_start else word) + punctuation + noise
        is_sentence_start = punctuation == "."
        text += "\n" if is_sentence_start and rng.random() < 0.3 else " "
    return text.upper() if noise.startswith("!") else text


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[LabelledText]:
    """Yield labelled texts with two values each, about half of them non-PII. Some texts are noisy or uppercased."""
    rng = random.Random(seed)
    weights = [
        len(formats) + len(templates) / 2 for _, templates, formats in _VALUE_SPECS
    ]
    for _ in range(count):
        noise = (
            ""
            if rng.random() < 0.85
            else rng.choice((" |", "!!", rng.choice("!#$%&*") * rng.randint(1, 3)))
        )
        text, spans = _random_prose(rng, True, noise), []
        for kind, templates, formats in rng.choices(_VALUE_SPECS, weights, k=2):
            (prefix, suffix), value = rng.choice(templates).split(
                "{}"
            ), _fill_placeholders(rng.choice(formats), rng)
            text += _fill_placeholders(prefix, rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            punctuation = rng.choice(_TRAILING_PUNCTUATION)
            text += (
                value
                + suffix
                + punctuation
                + noise
                + rng.choice("      \n")
                + _random_prose(rng, punctuation == ".", noise)
            )
        yield text, spans
