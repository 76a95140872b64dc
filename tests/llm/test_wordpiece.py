from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stockferry.llm import queries
from stockferry.llm.wordpiece import WordPieceAutomaton, count_pieces, read_vocabulary
from tests.llm.corpus import documents
from tests.support import to_multiset, get_executed_plan


def count_greedy_wordpieces(word, vocabulary):
    start = n_pieces = 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * bool(start) + word[start:end] in vocabulary
        ]
        if not match_ends:
            return 0
        start, n_pieces = max(match_ends), n_pieces + 1
    return n_pieces


@settings(max_examples=1000)
@given(
    st.sets(
        st.builds(
            str.__add__,
            st.sampled_from(["", "##"]),
            st.text("ab", min_size=1, max_size=4),
        ),
        max_size=25,
    ),
    st.text("ab", min_size=1, max_size=12),
)
def test_automaton_count_equals_greedy_longest_match(vocabulary, word):
    assert WordPieceAutomaton(vocabulary).count(word) == count_greedy_wordpieces(
        word, vocabulary
    )


def test_report_matches_reference_wordpiece_tokenizer(spark, small_dir):
    pieces = [
        "[UNK]",
        *read_vocabulary(
            queries.resolve_tokenizer_path(queries.WORDPIECE_VOCABULARY_FILE)
        ),
    ]
    piece_to_id = {piece: n for n, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = queries.read_table(spark, small_dir, "documents").collect()
    encodings = ((doc.doc_id, tokenizer.encode(doc.text)) for doc in docs)
    expected = Counter(
        (doc_id, len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0))
        for doc_id, encoding in encodings
    )
    report = queries.count_word_pieces(spark, small_dir)
    assert to_multiset(report) == expected
    assert "Exchange" not in get_executed_plan(report)


def test_edge_cases_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n##d\n!\nw\n##ww\n##w\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    rows = [
        (1, None),
        (2, ""),
        (3, "undo!\xa0undone 🎁"),
        (None, "w" * 300_000),
        (5, "un"),
        (5, "un"),
    ]
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 4, 5, 2),
        (None, 1, 150_001, 0),
        (5, 1, 1, 0),
        (5, 1, 1, 0),
    ]
    assert to_multiset(count_pieces(documents(spark, rows), vocabulary)) == Counter(
        expected
    )
    assert (
        list(to_multiset(count_pieces(documents(spark, rows[:1]), vocabulary)))
        == expected[:1]
    )
    assert count_pieces(documents(spark, []), vocabulary).collect() == []
