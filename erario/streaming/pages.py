"""Streaming jobs that monitor downloads as their expense pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import page_bodies
from erario.ingestion import chains
from erario.ingestion.chains import EXPENSE_CHAIN_KEYS, PAGES_PER_BLOCK
from erario.streaming.job import StatefulJob, StreamingJob

DOWNLOAD_KEY_SCHEMA = schemas.layout(
    run_at=schemas.UTC_TIME, ano=schemas.INT, codigo=schemas.TEXT
)


class PageAssembly(StreamingJob):
    """Track how many consecutive valid pages each download has, starting from page one.

    A late page, or a newer response for an earlier page, can extend or shorten a page chain. The
    job stores each response's classification, without its body, partitioned by run and page block.
    A micro-batch recomputes only the affected blocks, then their chains from the block summaries.
    """

    VERDICTS = schemas.extend(
        DOWNLOAD_KEY_SCHEMA,
        pagina=schemas.INT,
        response_id=schemas.LONG,
        state=schemas.TEXT,
        n_records=schemas.LONG,
    )
    BLOCKS = schemas.extend(
        DOWNLOAD_KEY_SCHEMA,
        **dict.fromkeys(
            ["block", "n_pages", "good_pages", "unbroken_pages"], schemas.LONG
        ),
        block_records=schemas.LONG,
        breaking_state=schemas.TEXT,
    )
    PROGRESS = schemas.extend(
        DOWNLOAD_KEY_SCHEMA,
        pages_kept=schemas.LONG,
        records_kept=schemas.LONG,
        pages_waiting=schemas.LONG,
        is_complete=schemas.BOOLEAN,
    )

    def __init__(
        self, spark: SparkSession, folder: str, pages_per_block: int = PAGES_PER_BLOCK
    ):
        super().__init__(spark, folder)
        self.pages_per_block = pages_per_block
        partition_key = F.xxhash64(
            "run_at", "ano", chains.block_number(pages_per_block)
        )
        self.verdicts = self._log("verdicts", self.VERDICTS, partition_key)
        self.blocks = self._table("blocks", self.BLOCKS, [*EXPENSE_CHAIN_KEYS, "block"])
        self.progress = self._table("progress", self.PROGRESS, EXPENSE_CHAIN_KEYS)

    def transform(self, source: DataFrame) -> DataFrame:
        return chains.classify_responses(source, EXPENSE_CHAIN_KEYS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        block_size = self.pages_per_block
        appended = self.verdicts.append(batch_id, batch_df)
        affected_keys = appended.select(
            *EXPENSE_CHAIN_KEYS, chains.block_number(block_size).alias("block")
        ).distinct()
        pages = chains.get_latest_per_page(
            self.verdicts.parts_like(appended), EXPENSE_CHAIN_KEYS
        )
        blocks = chains.PageChains(pages, EXPENSE_CHAIN_KEYS, block_size).blocks()
        self.blocks.upsert(
            batch_id, blocks.join(affected_keys, affected_keys.columns, "left_semi")
        )

        chain_blocks = self.blocks.read(
            among=appended.select(*EXPENSE_CHAIN_KEYS).distinct()
        )
        summary = chains.combine_blocks(chain_blocks, EXPENSE_CHAIN_KEYS, block_size)
        is_complete = F.col("stop_reason") == page_bodies.COMPLETE
        self.progress.upsert(batch_id, summary.withColumn("is_complete", is_complete))

    def result(self) -> DataFrame:
        return self.progress.read()


class FetchHealth(StatefulJob):
    """Count responses and failures per requested code in five-minute windows."""

    WINDOW = "5 minutes"
    FAILURES = {
        "n_no_response": page_bodies.NO_RESPONSE,
        "n_http_errors": page_bodies.HTTP_ERROR,
        "n_blank": page_bodies.BLANK_BODY,
    }
    WINDOWS = schemas.layout(
        window_start=schemas.UTC_TIME,
        codigo=schemas.TEXT,
        n_responses=schemas.LONG,
        **dict.fromkeys(FAILURES, schemas.LONG),
        failure_rate=schemas.DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.windows = self._table("windows", self.WINDOWS, ["window_start", "codigo"])

    def transform(self, source: DataFrame) -> DataFrame:
        failure = F.col("failure")
        return (
            source.withColumn("failure", page_bodies.transport_failure())
            .groupBy(F.window("fetched_at", self.WINDOW), "codigo")
            .agg(
                F.count("*").alias("n_responses"),
                *(
                    F.count_if(failure == kind).alias(name)
                    for name, kind in self.FAILURES.items()
                ),
                (F.count(failure) / F.count("*")).alias("failure_rate"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()
