"""Chat templates and token ids: exact round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cohortmart.llm import bpe, chat


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_texts_equal_the_tokenizers_library(table, odd, path):
    rng = random.Random(17)
    letters = "aabcdeeiourstn'.,!?0123 \n\t-_éßñ你好Σς́ \x1f İ"
    texts = odd | {100 + k: "".join(rng.choices(letters, k=rng.choice([5, 50, 500]))) for k in range(150)}
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rows = {r.doc_id: r for r in bpe.encode_decode(table(texts), bpe.load_vocabulary(path)).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, repr(text)[:80]
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_decode(table({}), bpe.load_vocabulary(path)).count() == 0


def test_ids_of_every_code_point_equal_the_tokenizers_library(path):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{''.join(x + 'b' for x in points[k : k + 8])} {' '.join(points[k : k + 8])}" for k in range(0, 0x32000, 8)]
    texts += [f"e{a}{b}" for a in "\u0301\u0327\u1dfa\u0f39" for b in "\u0316\u0345\u3099"] + points[0x32000::997]
    encoder = bpe.Encoder(bpe.load_vocabulary(path))
    ids, offsets = encoder.encode(texts)
    wrong = [k for k, x in enumerate(library.encode_batch(texts, add_special_tokens=False)) if x.ids != ids[offsets[k] : offsets[k + 1]].tolist()]
    assert not wrong, [texts[k] for k in wrong[:5]]


#: Made-up turns that quote control strings, escapes and line ends.
SAID = ["", "hello", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<\\\\|", "<|<|", "%0A %25", "{{ x }} {% if %}", "\n\n", "<", "|im_end|>"]


def test_conversations_read_back_as_they_were(spark):
    rng = random.Random(19)
    rows = [(k, turn, rng.choice(["user", "assistant", "system", "a\nb<|im_end|>", "%0A"]), rng.choice(SAID)) for k in range(80) for turn in range(rng.choice([1, 2, 5]))]
    stored = spark.createDataFrame([(*row, "x") for row in rows[::-1]], "conv_id long, turn int, role string, text string, messages string")
    found = chat.format_conversations(stored).collect()
    assert len(found) == 80
    for r in found:
        turns = [(role, text) for k, _, role, text in rows if k == r.conv_id]
        assert chat.read_turns(r.formatted) == turns
        assert chat.read_learnt(r.formatted, [(s.start, s.end) for s in r.spans]) == [text for role, text in turns if role == "assistant"]


def test_null_roles_texts_turns_and_repeated_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, "assistant", None)]
    found = {r.conv_id: chat.read_turns(r.formatted) for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {None: [("", "")], 1: [("assistant", ""), ("user", "hi"), ("user", "hi")]}
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_template_language():
    render = chat.compile_template("{% for m in all %}{% if m.kind == 'a' and not m.off %}A{% elif m.kind != 'b' %}?{% else %}{% generation %}[{{ m.text|trim + '!' }}]{% endgeneration %}{% endif %}{% endfor %}")
    assert render(all=[{"kind": "a"}, {"kind": "b", "text": " x "}, {"kind": "a", "off": True}, {}]) == ("A[x!]??", [(1, 5)])
    assert chat.parse("a{{ 'b' + 'c' }}{% if 'x' == 'x' %}d{% else %}{{ e }}{% endif %}") == [("text", "abcd")]
    assert chat.compile_template("{{ add_generation_prompt }}")(add_generation_prompt="yes")[0] == "yes"


@pytest.mark.parametrize("source", ["{{ x() }}", "{{ x|open }}", "{% for x %}{% endfor %}", "{% if x %}", "{% endif %}", "{{ 'a }}", "{{ a b }}", "{% import os %}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(chat.TemplateError):
        chat.parse(source)


def test_templates_reach_no_python_objects():
    assert chat.compile_template("{{ m.__class__ }}{{ m.text.__class__ }}{{ m['__len__'] }}")(m={"text": "a"})[0] == ""


def test_generation_prompt_ends_the_text():
    text, spans = chat.compile_template(chat.TEMPLATE)(messages=[{"role": "user", "text": "hi"}], add_generation_prompt=True)
    assert text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n" and not spans
