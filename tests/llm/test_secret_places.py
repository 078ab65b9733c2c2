"""Places of secrets in texts with characters of several bytes. All credentials are made up."""

from time import process_time

from reelflow.llm.secret_scan import KINDS, Scanner

PART = "né \U0001f511 password = geheim42 – token:abcdef123 ü " + "0123456789abcdef" * 2 + "\n"


def test_places_count_code_points():
    text = PART * 3
    found = [(KINDS[s.kind], text[s.start : s.end]) for s in Scanner().scan(text.encode())]
    assert found == [("assign", "password = geheim42"), ("assign", "token:abcdef123"), ("hex", "0123456789abcdef" * 2)] * 3


def test_time_grows_with_the_text():
    """Ten times the text takes far less than a hundred times as long."""
    scanner, seconds = Scanner(), []
    for times in (4_000, 40_000):
        text, start = (PART * times).encode(), process_time()
        assert len(scanner.scan(text)) == 3 * times
        seconds.append(process_time() - start)
    assert seconds[1] < 40 * seconds[0]
