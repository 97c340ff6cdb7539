"""Streaming versions of the main job's stages: ingest, clean, encode, geocode and enrich."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.columns import ColumnOrName, column
from meterline.functions.places import is_known_address
from meterline.ingest.deliveries import (
    TEXT_OPTIONS,
    number_lines,
    parse_and_split_lines,
    with_file_position,
)
from meterline.operators.cleaning import nan_to_null
from meterline.operators.encoding import (
    CATEGORY_KEY,
    FITTED_DOMAINS,
    LOCATION,
    assign_new_codes,
    encode,
    encode_flags,
    unpivot_categories,
)
from meterline.operators.geocoding import (
    UNANSWERED_STATUSES,
    add_coordinates,
    to_gazetteer_entries,
    geocode_resumably,
)
from meterline.plans.load import ENRICHMENT_COLUMNS
from meterline.schema import (
    CODE_SCHEMA,
    GAZETTEER_SCHEMA,
    ARRIVAL_METADATA_COLUMNS,
    ROUTE_COLUMNS,
)
from meterline.sources.geocoders import Geocoder, RecordedGeocoder
from meterline.sources.scratch import materialize, new_scratch_path
from meterline.sources.stored_table import AtomicPartitionedTable
from meterline.sources.tables import read_table
from meterline.streaming.base import StreamingJob, for_each_batch
from meterline.streaming.feed import FILES_PER_BATCH, is_timely, replay, timely_trips
from meterline.streaming.repeats import SeenRecords


def read_csv_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of CSV files landing in a directory, keeping each file in one batch."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return with_file_position(reader.text(input_dir), input_dir)


class StreamingIngest(StreamingJob):
    """Routes lines from `read_csv_stream` to `trips` or `quarantine`, and logs sources in `files`."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.trips = AtomicPartitionedTable(spark, f"{base_dir}/trips")
        self.quarantine = AtomicPartitionedTable(spark, f"{base_dir}/quarantine")
        self.files = AtomicPartitionedTable(spark, f"{base_dir}/files")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ingest": for_each_batch(stream, self._ingest)}

    def _ingest(self, lines: DataFrame, batch_id: int) -> None:
        tables = (self.trips, self.quarantine, self.files)
        for table, df in zip(
            tables, parse_and_split_lines(number_lines(lines)), strict=True
        ):
            table.write(df, batch=batch_id)

    def file_report(self, file_key: ColumnOrName = "file_name") -> DataFrame:
        """Summarize the accepted and quarantined records per file.

        Files are grouped by `file_key`, an expression over `file_name`. This allows a directory
        of part files to be reported as a single input.
        """
        trips, quarantine, files = (
            table.read().withColumn("file_name", column(file_key))
            for table in (self.trips, self.quarantine, self.files)
        )
        accepted = trips.groupBy("file_name").agg(
            F.count("*").alias("accepted"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped"),
            F.count_distinct("pu_location").alias("locations"),
        )
        rejected = quarantine.groupBy("file_name").agg(F.count("*").alias("rejected"))
        return (
            files.select("file_name")
            .distinct()
            .join(accepted, "file_name", "left")
            .join(rejected, "file_name", "left")
            .select("file_name", "accepted", "rejected", "tipped", "locations")
            .fillna(0)
        )


class StreamingCleaning(StreamingJob):
    """Appends cleaned on-time trips to `trips`, and records that fail `is_timely` to `untimely`."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.trips = AtomicPartitionedTable(spark, f"{base_dir}/trips")
        self.untimely = AtomicPartitionedTable(spark, f"{base_dir}/untimely")
        self._seen = SeenRecords(spark, f"{base_dir}/seen")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"clean": for_each_batch(stream, self._clean)}

    def _clean(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trips.write(timely_trips(batch_df, batch_id, self._seen), batch=batch_id)
        self.untimely.write(batch_df.filter(~is_timely()), batch=batch_id)


class StreamingEncoding(StreamingJob):
    """Assigns each new category a stable code in `codes`, and appends encoded rows to `records`."""

    def __init__(
        self, spark: SparkSession, base_dir: str, initial_codes: DataFrame
    ) -> None:
        super().__init__(spark, base_dir)
        self.codes = AtomicPartitionedTable(spark, f"{base_dir}/codes")
        self.records = AtomicPartitionedTable(spark, f"{base_dir}/records")
        if not self.codes.exists():
            null_arrival_id = F.lit(None).cast("bigint").alias("first_arrival_id")
            self.codes.write(initial_codes.select(*CODE_SCHEMA.names, null_arrival_id))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"encode": for_each_batch(stream, self._encode)}

    def _encode(self, batch_df: DataFrame, batch_id: int) -> None:
        first_occurrences = (
            unpivot_categories(batch_df, FITTED_DOMAINS, ARRIVAL_METADATA_COLUMNS)
            .groupBy(*CATEGORY_KEY)
            .agg(F.min(F.struct(*ARRIVAL_METADATA_COLUMNS, "slot")).alias("first"))
        )
        new_codes = assign_new_codes(self.codes.read(), first_occurrences, ["first"])
        first_arrival_id = F.col("first.arrival_id").alias("first_arrival_id")
        # Write the codes first so stored records never reference a code missing from the table.
        self.codes.write(
            new_codes.select(*CODE_SCHEMA.names, first_arrival_id), batch=batch_id
        )
        encoded = encode_flags(encode(nan_to_null(batch_df), self.codes.read()))
        self.records.write(encoded, batch=batch_id)


class StreamingGeocoding(StreamingJob):
    """Geocodes each uncached address once, logs it in `requests`, and updates `gazetteer`."""

    def __init__(
        self, spark: SparkSession, base_dir: str, cache: DataFrame, geocoder: Geocoder
    ) -> None:
        super().__init__(spark, base_dir)
        self.geocoder = geocoder
        self.gazetteer = AtomicPartitionedTable(spark, f"{base_dir}/gazetteer")
        self.requests = AtomicPartitionedTable(
            spark, f"{base_dir}/requests", F.col("outcome")
        )
        if not self.gazetteer.exists():
            self.gazetteer.write(nan_to_null(cache.select(*GAZETTEER_SCHEMA.names)))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "geocode": for_each_batch(
                stream.select("arrived_at", *ROUTE_COLUMNS), self._geocode
            )
        }

    def retry_failed(self) -> None:
        """Retry failed geocoding requests, for example after a service outage.

        Call this only while the stream is stopped. Results are written to the gazetteer; `requests`
        is unchanged and logs only the first request for each address.
        """
        if self.requests.exists():
            failed = self.requests.read(UNANSWERED_STATUSES).join(
                self._located(), "address", "left_anti"
            )
            self.gazetteer.write(to_gazetteer_entries(self._ask(failed)))

    def _located(self) -> DataFrame:
        return self.gazetteer.read().select(F.col("city").alias("address"))

    def _ask(self, addresses: DataFrame) -> DataFrame:
        return geocode_resumably(addresses, self.geocoder, f"{self.folder}/answers")

    def _geocode(self, batch_df: DataFrame, batch_id: int) -> None:
        # Log the results first so a replayed batch does not repeat any requests.
        if not self.requests.has_batch(batch_id):
            new_addresses = materialize(self._new_addresses(batch_df))
            results = new_addresses.join(self._ask(new_addresses), "address")
            self.requests.write(
                results.withColumn("batch", F.lit(batch_id)), batch=batch_id
            )
        logged_results = self.requests.read().filter(F.col("batch") == batch_id)
        self.gazetteer.write(to_gazetteer_entries(logged_results), batch=batch_id)

    def _new_addresses(self, batch_df: DataFrame) -> DataFrame:
        seen = self._located()
        if self.requests.exists():
            seen = seen.union(self.requests.read(UNANSWERED_STATUSES).select("address"))
        return (
            batch_df.select(
                F.explode(F.array(*ROUTE_COLUMNS)).alias("address"), "arrived_at"
            )
            .filter(is_known_address("address"))
            .groupBy("address")
            .agg(F.min("arrived_at").alias("first_seen"))
            .join(seen, "address", "left_anti")
        )


class StreamingEnrichment(StreamingJob):
    """Appends every record to `records`, with location codes, addresses and coordinates."""

    def __init__(
        self, spark: SparkSession, base_dir: str, codes: DataFrame, gazetteer: DataFrame
    ) -> None:
        super().__init__(spark, base_dir)
        self.codes = codes
        self.gazetteer = gazetteer
        self.records = AtomicPartitionedTable(spark, f"{base_dir}/records")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"enrich": for_each_batch(stream, self._enrich)}

    def _enrich(self, batch_df: DataFrame, batch_id: int) -> None:
        with_addresses = nan_to_null(batch_df).withColumns(
            {f"{name}_address": F.col(name) for name in ROUTE_COLUMNS}
        )
        encoded = encode(with_addresses, self.codes, {LOCATION: ROUTE_COLUMNS})
        self.records.write(add_coordinates(encoded, self.gazetteer), batch=batch_id)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, clean and derive features for the recorded feed's trips as they arrive."""
    job = StreamingCleaning(spark, new_scratch_path(spark, "live-cleaning"))
    replay(read_table(spark, data_dir, "trip_arrivals"), job)
    return job.trips.read()


def stream_extend_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable code to each new category when it first appears in the recorded feed."""
    saved_codes = read_table(spark, data_dir, "saved_codes")
    job = StreamingEncoding(
        spark, new_scratch_path(spark, "live-encoding"), saved_codes
    )
    replay(read_table(spark, data_dir, "trip_arrivals"), job)
    return job.codes.read()


def stream_geocode_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each uncached address when it first appears in the recorded feed."""
    job = StreamingGeocoding(
        spark,
        new_scratch_path(spark, "live-geocoding"),
        read_table(spark, data_dir, "gps_cache"),
        RecordedGeocoder(read_table(spark, data_dir, "geocoder_replies")),
    )
    replay(read_table(spark, data_dir, "trip_arrivals"), job)
    is_answered = (~F.col("outcome").isin(*UNANSWERED_STATUSES)).alias("answered")
    return job.requests.read().select(
        F.col("address").alias("city"),
        "first_seen",
        is_answered,
        "longitude",
        "latitude",
    )


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach saved location codes and coordinates to each record, and load it exactly once."""
    job = StreamingEnrichment(
        spark,
        new_scratch_path(spark, "live-enrichment"),
        read_table(spark, data_dir, "saved_codes"),
        read_table(spark, data_dir, "gps_cache"),
    )
    replay(read_table(spark, data_dir, "trip_arrivals"), job)
    return job.records.read().select("arrival_id", *ROUTE_COLUMNS, *ENRICHMENT_COLUMNS)
