"""Shared feed logic: select source rows, assemble them into documents, paginate and publish."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from ledgerloom.defaults import SOURCE_ID
from ledgerloom.operators.key_ranges import KeyOrder, sort_columns
from ledgerloom.operators.paging import Page, assign_pages, page_summary, take_page
from ledgerloom.operators.pruning import filter_by_keys
from ledgerloom.parameters import require_known_options
from ledgerloom.runtime import pin
from ledgerloom.sinks.documents import publish_documents
from ledgerloom.sources.tables import ErpTables
from ledgerloom.task_sizes import materialize_documents


@dataclass(frozen=True)
class Feed:
    """The definition of a feed.

    Attributes:
        name: The feed's identifier in runs, folder names and the CLI.
        select: Takes the tables and the feed's optional filters, and returns the matching source rows.
        assemble: Transforms selected rows into one row per document, with child records nested in sorted arrays.
        document: Takes the source id and returns the output struct for an assembled row.
        order: The document sort columns, each mapped to ``F.asc`` or ``F.desc``.
        grouped_by: The grouping key, if a document aggregates multiple selected rows.
        children: The large child tables read by ``assemble``, mapped to their join keys with the selected rows.
        own_lines: The child table, if any, that the time-based load layout stores by its parent's modification time.
        item_lines: The child table, if any, that ``assemble`` joins to the item master.
    """

    name: str
    select: Callable[..., DataFrame]
    assemble: Callable[[ErpTables, DataFrame], DataFrame]
    document: Callable[[str], Column]
    order: KeyOrder
    grouped_by: str | None = None
    children: Mapping[str, Sequence[str]] = field(default_factory=dict)
    own_lines: str | None = None
    item_lines: str | None = None

    def build(
        self, tables: ErpTables, page: Page | None = None, **filters
    ) -> DataFrame:
        """Return the assembled rows matching the filters, optionally for one page. Documents never span pages."""
        rows = self._selected(tables, filters)
        tables = self._without_old_lines(tables, filters)
        if page is not None:
            page_rows = pin(self._on_page(rows, page))
            return self.assemble(
                self._without_other_items(
                    self._without_other_children(tables, page_rows)
                ),
                page_rows,
            )
        if any(value is not None for value in filters.values()):
            return self.assemble_few(tables, rows)
        return self.assemble(tables, rows)

    def assemble_few(self, tables: ErpTables, rows: DataFrame) -> DataFrame:
        """Assemble a small selection, pruning the child tables to matching keys first to avoid unnecessary work."""
        return self.assemble(self._without_other_children(tables, rows), rows)

    def build_pages(self, tables: ErpTables, size: int, **filters) -> DataFrame:
        """Return all assembled rows with their position, page number and pagination metadata."""
        rows = self._selected(tables, filters)
        tables = self._without_old_lines(tables, filters)
        paginated = assign_pages(self._one_per_document(rows), self.sort_order(), size)
        if self.grouped_by is None:
            return self.assemble(tables, paginated)
        page_assignments = paginated.drop(
            *[name for name in self.order if name != self.grouped_by]
        )
        return self.assemble(tables, rows).join(page_assignments, self.grouped_by)

    def envelope(self, tables: ErpTables, page: Page, **filters) -> DataFrame:
        """Return one row of pagination metadata: document count, page count and whether ``page`` is the last."""
        return page_summary(
            self._one_per_document(self._selected(tables, filters)), page
        )

    def documents(self, assembled: DataFrame, source_id: str = SOURCE_ID) -> DataFrame:
        """Project assembled rows to the feed's output schema."""
        return assembled.select(self.document(source_id).alias("document")).select(
            "document.*"
        )

    def write(
        self,
        tables: ErpTables,
        output: str,
        source_id: str = SOURCE_ID,
        page: Page | None = None,
        **filters,
    ) -> None:
        """Write the documents as the next batch of ``output`` in a single pass, without materializing them."""
        self._write(self.build(tables, page, **filters), output, source_id, page)

    def publish(
        self,
        tables: ErpTables,
        output: str | None = None,
        source_id: str = SOURCE_ID,
        page: Page | None = None,
        **filters,
    ) -> DataFrame:
        """Like ``write``, but also materialize and return the assembled rows."""
        assembled = materialize_documents(self.build(tables, page, **filters))
        self._write(assembled, output, source_id, page)
        return assembled

    def sort_order(self) -> list[Column]:
        """Return the sort expressions for the documents."""
        return sort_columns(self.order)

    def _write(
        self,
        assembled: DataFrame,
        output: str | None,
        source_id: str,
        page: Page | None,
    ) -> None:
        output_rows = (
            assembled
            if page is None
            else assembled.orderBy(*self.sort_order()).limit(page.size)
        )
        publish_documents(self.documents(output_rows, source_id), self.name, output)

    def _selected(self, tables: ErpTables, filters: Mapping[str, object]) -> DataFrame:
        require_known_options(self.select, filters)
        return self.select(tables, **filters)

    def _without_old_lines(
        self, tables: ErpTables, filters: Mapping[str, object]
    ) -> ErpTables:
        if self.own_lines is None:
            return tables
        lines = tables.around(self.own_lines, changed_from=filters.get("updated_since"))
        return tables.replace(**{self.own_lines: lines})

    def _without_other_children(self, tables: ErpTables, rows: DataFrame) -> ErpTables:
        return tables.replace(
            **{
                name: filter_by_keys(tables[name], rows, keys)
                for name, keys in self.children.items()
            }
        )

    def _without_other_items(self, tables: ErpTables) -> ErpTables:
        """Prune the item master to the referenced items to avoid broadcasting or shuffling all of it for every page."""
        if self.item_lines is None:
            return tables
        return tables.replace(
            inv_mast=filter_by_keys(
                tables["inv_mast"], tables[self.item_lines], ["inv_mast_uid"]
            )
        )

    def _one_per_document(self, rows: DataFrame) -> DataFrame:
        return rows if self.grouped_by is None else rows.select(*self.order).distinct()

    def _on_page(self, rows: DataFrame, page: Page) -> DataFrame:
        documents = take_page(self._one_per_document(rows), self.order, page)
        if self.grouped_by is None:
            return documents
        return filter_by_keys(rows, documents, [self.grouped_by])
