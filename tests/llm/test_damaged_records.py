"""Web archive records whose payload was damaged on purpose for the test."""

import gzip
import hashlib

from hubscope.llm.warc import read_record


def test_size_and_digest_are_those_of_the_payload_that_was_read():
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n"
    for payload in (b"<p>hi</p>", b"<p>hX</p>", b"<p>h"):
        head = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Target-URI: http://a\r\n"
                f"WARC-Payload-Digest: sha1:{'A' * 32}\r\nContent-Length: {len(http) + len(payload)}\r\n\r\n").encode()
        found = read_record(gzip.compress(head + http + payload + b"\r\n\r\n"))
        assert (found["payload_bytes"], found["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
