"""Web archive derivatives: a metadata (WAT) record and a plain-text conversion (WET) record for each response.

Both reference their response via ``WARC-Refers-To`` and copy its target URI, date and digests, so extracted text can
always be traced to its source capture. Records are converted map-side, without a shuffle.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.llm import warc
from leafmill.llm.warc import Record
from leafmill.llm.web_pages import parse_html, parse_response
from leafmill.sources.locations import Location

_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_JSON_ENCODER = json.JSONEncoder(ensure_ascii=False, check_circular=False)


def derive_records(records: DataFrame) -> DataFrame:
    """Return the derivatives of each ``response`` record as ``headers, block``. Other record types are skipped.

    The metadata record's block is JSON containing all ``source_headers``, digest verification results, the HTTP status
    and header fields, and the page's title, meta elements and links. Its ``WARC-Concurrent-To`` references the
    conversion record, which is emitted for every HTML or plain-text payload of any size, even with no visible text.

    A response with a null, empty or unparseable block produces only a metadata record, with the error in ``problem``.
    Missing digests are computed, a missing record id is derived from the record's content, and other missing fields are
    omitted. Derived ids depend only on the response's id, so duplicate rows produce identical records. Other columns
    are ignored.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return warc.as_batches(
            derived
            for response in warc.iter_records(batches)
            for derived in _derive_from_response(response)
        )

    responses = records.select("headers", "block").filter(
        F.col("headers")["WARC-Type"] == "response"
    )
    return responses.mapInArrow(
        derive_batches, "headers map<string,string>, block binary"
    )


def build_derivatives(archive: Location, target: Location) -> DataFrame:
    """Write the derivatives of all WARC files under ``archive`` to a new directory and return ``file, n_records``.

    Metadata records go to ``*.wat.gz`` files and conversion records to ``*.wet.gz`` files. A corrupt source file is read
    up to the first error, which is reported in a metadata record whose target URI is that file.
    """
    derived = derive_records(_read_errors_to_responses(warc.read_warc(archive)))
    is_metadata = F.col("headers")["WARC-Type"] == "metadata"
    return warc.write_warc(derived, target, F.when(is_metadata, "wat").otherwise("wet"))


def _read_errors_to_responses(records: DataFrame) -> DataFrame:
    """Represent the unreadable part of a file as one truncated response, so the data loss is recorded."""
    fields = {
        "WARC-Type": F.lit("response"),
        "WARC-Target-URI": F.col("file"),
        "WARC-Truncated": F.col("problem"),
    }
    placeholder_headers = F.map_from_arrays(
        F.lit(list(fields)), F.array(*fields.values())
    )
    return records.withColumn("headers", F.coalesce("headers", placeholder_headers))


def _derive_from_response(response: Record) -> list[Record]:
    source_headers = response.headers
    block_digest = source_headers.get("WARC-Block-Digest") or warc.digest(
        response.block
    )
    target_uri = source_headers.get("WARC-Target-URI")
    date = source_headers.get("WARC-Date")
    source_id = source_headers.get("WARC-Record-ID") or warc.record_id(
        target_uri, date, block_digest
    )
    metadata, payload_digest, text = _parse_response(response)

    def build_record(
        record_type: str, content_type: str, content: str, extra_headers: dict[str, str]
    ) -> Record:
        block = content.encode(errors="replace")
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": warc.record_id(record_type, source_id),
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            **extra_headers,
            "WARC-Source-Block-Digest": block_digest,
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": warc.digest(block),
            "Content-Type": content_type,
            "Content-Length": str(len(block)),
        }
        if None in (date, target_uri, payload_digest):
            headers = {
                name: value for name, value in headers.items() if value is not None
            }
        return Record(headers, block)

    conversions = (
        []
        if text is None
        else [build_record("conversion", "text/plain; charset=utf-8", text, {})]
    )
    concurrent_to_header = {
        "WARC-Concurrent-To": conversion.headers["WARC-Record-ID"]
        for conversion in conversions
    }
    return [
        build_record(
            "metadata",
            "application/json",
            _JSON_ENCODER.encode(metadata),
            concurrent_to_header,
        ),
        *conversions,
    ]


def _parse_response(record: Record) -> tuple[dict, str | None, str | None]:
    """Return a response's metadata, payload digest and extracted text, if any."""
    block_digest, payload_digest, text = (
        *map(record.headers.get, ("WARC-Block-Digest", "WARC-Payload-Digest")),
        None,
    )
    metadata = {
        "source_headers": record.headers,
        "block_digest_holds": warc.digest_matches(block_digest, record.block),
    }
    try:
        response = parse_response(record.block)
        metadata["payload_digest_holds"] = warc.digest_matches(
            payload_digest, response.payload
        )
        metadata["http"] = {
            "status": response.status,
            "fields": response.fields,
            "payload_bytes": len(response.payload),
        }
        payload_digest = payload_digest or warc.digest(response.payload)
        if response.media_type == "text/plain":
            text = response.text()
        elif response.media_type in _HTML_TYPES:
            text, title, metas, links = parse_html(response.text())
            metadata["html"] = {"title": title, "metas": metas, "links": links}
    except ValueError as error:
        metadata["problem"] = str(error)
    return metadata, payload_digest, text
