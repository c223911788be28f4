"""Load the six source extracts into the warehouse.

Each step inserts only rows with a new natural key and commits the table atomically with its quarantined rows.
Loads are idempotent, so an interrupted load can be resumed by rerunning it: existing rows keep their keys, and
no rows are lost or duplicated. Later extracts can be loaded incrementally in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.identifiers import claim_number, contract_number
from coverlake.operators.joins import with_min_value, lookup_join, union_all
from coverlake.operators.marks import ROW_ID, with_flags, with_row_ids
from coverlake.operators.ordering import number_rows
from coverlake.operators.profiling import approximate_profile
from coverlake.operators.rows import all_not_null, filter_new_rows, prefilter_existing
from coverlake.plans.warehouse import rules
from coverlake.plans.warehouse.books import StoredBook
from coverlake.plans.warehouse.rules import GroupTerms
from coverlake.schemas import Table
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import (
    COUNTY,
    EXTRACTS,
    PLAN_LIST,
    STG_CHRONIC,
    STG_CLAIM,
    STG_CLAIMDX,
    STG_DXCODE,
    STG_PATIENT,
    STG_PROVIDER,
)
from coverlake.session import together
from coverlake.sources.inputs import InputTables
from coverlake.sources.literals import create_local_df
from coverlake.sources.scratch import materialize
from coverlake.sources.store import TableStore, Transaction

FULL_LOAD = "full"


def load_warehouse(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    *,
    name: str | None = None,
    staged: bool = False,
) -> TableStore:
    """Load the Parquet extracts from ``input_folder`` into ``warehouse_folder`` and return the table store.

    Args:
        name: Quarantine partition for rejected rows. Defaults to a name derived from the full input path, so a
            rerun overwrites its own rejected rows without affecting those loaded from other folders.
        staged: Read the extracts from the warehouse's staging tables, and only the counties from the input folder.
    """
    store = TableStore(spark, warehouse_folder)
    inputs = InputTables.in_folder(spark, input_folder)
    if staged:
        inputs = inputs.replacing({table: store.read(table) for table in EXTRACTS})
    WarehouseLoad(inputs, store, name=name or load_name(input_folder)).run()
    return store


def load_name(input_folder: str) -> str:
    """Return the folder's base name plus a hash of its full path, truncated for use in a partition name."""
    path = PurePosixPath(input_folder)
    return f"{path.name}-{hashlib.sha256(str(path).encode()).hexdigest()[:12]}"


class WarehouseLoad:
    """Warehouse load steps. Each requires its parent tables to be loaded and returns the inserted row count.

    Rejected rows are quarantined under the load's ``name``, overwriting those from an earlier run with that name.
    """

    def __init__(
        self,
        inputs: InputTables,
        store: TableStore,
        terms: GroupTerms = GroupTerms(),
        name: str = FULL_LOAD,
    ) -> None:
        self.inputs = inputs
        self.store = store
        self.terms = terms
        self.name = name

    def run(self) -> None:
        """Load and profile all fifteen tables."""
        self.together(
            self.territories,
            self.members,
            self.products,
            self.providers,
            self.diagnosis_codes,
        )
        self.together(self.group_cover, self.addresses)
        self.claims()
        self.together(self.claim_diagnoses, self.chronic_conditions)
        self.statistics()

    def together(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently."""
        return together(self.store.spark, *steps)

    def covered_members(self) -> None:
        """Load members, their group contracts and all upstream tables."""
        self.together(self.territories, self.members, self.products)
        self.group_cover()

    def ready_to_sell(self) -> None:
        """Load the prerequisites for issuing a policy: listed plans, members and their group contracts."""
        self.together(
            self.territories,
            self.members,
            lambda: (self.listed_plans(), self.products()),
        )
        self.group_cover()

    def group_cover(self) -> None:
        """Load members' account enrolments, group contracts and contract parties."""
        self.account_members()
        self.contracts()
        self.contract_parties()

    def territories(self) -> None:
        """Load counties, their ZIPs and their employer accounts."""
        self.geography()
        self.accounts()

    def geography(self) -> None:
        """Load counties and their ZIPs."""
        county = self.inputs[COUNTY]
        zips = rules.zip_codes(
            self.inputs[STG_PATIENT], county, self.terms.home_state_fips
        )
        zips = zips.withColumnRenamed("county_id", "primary_county_id")
        self.together(
            lambda: self._insert(COUNTY, county),
            lambda: self._insert(tables.ZIP_CODE, zips, "zip5"),
        )

    def accounts(self) -> int:
        return self._insert(
            tables.ACCOUNT,
            rules.accounts(self._book().zip_codes, self.terms),
            "county_id",
        )

    def members(self) -> int:
        """Load members with gapless surrogate keys, because contract numbers embed the member key."""
        patients = self.inputs[STG_PATIENT]

        def insert_members(transaction: Transaction) -> int:
            existing = transaction.read(tables.MEMBER).filter(
                all_not_null(tables.MEMBER.key)
            )
            new = filter_new_rows(
                rules.members(patients),
                StoredBook(transaction).per_member(existing),
                tables.MEMBER.key,
            )
            numbered = number_rows(
                new, None, "member_id", after=transaction.last_key(tables.MEMBER)
            )
            return transaction.append(tables.MEMBER, numbered)

        return self._with_quarantine(
            STG_PATIENT, rules.validate_patients(patients), insert_members
        )

    def addresses(self) -> int:
        book = self._book()
        zips = book.read(tables.ZIP_CODE).select("zip5", "zip_id")
        return self._insert(
            tables.MEMBER_ADDRESS,
            rules.addresses(self.inputs[STG_PATIENT], book.member_keys, zips),
        )

    def listed_plans(self) -> int:
        """Upsert the plans listed on the quote form, preserving their ids. Applicants can choose only these.

        Updates an existing plan with the same id and code. Raises ``ValueError`` if the id exists with another code.
        """
        listed = _with_literal_columns(
            with_min_value(self.inputs[PLAN_LIST], self._product(), "product_id"),
            is_listed=True,
        )
        with self.store.transaction() as transaction:
            existing = transaction.read(tables.PRODUCT_PLAN)
            existing_codes = existing.selectExpr("plan_id", "plan_code AS stored_code")
            if (
                conflict := listed.join(existing_codes, "plan_id")
                .filter("plan_code <> stored_code")
                .first()
            ):
                raise ValueError(
                    f"plan {conflict.plan_id} is stored as {conflict.stored_code}, not as {conflict.plan_code}"
                )
            return transaction.upsert(
                tables.PRODUCT_PLAN, filter_new_rows(listed, existing, listed.columns)
            )

    def products(self) -> None:
        """Insert the group product, its standard plan (unless the plan code exists) and the plan's base rider."""
        terms = self.terms
        plan = _with_literal_columns(
            self._product(),
            series_name=terms.series_name,
            plan_name=terms.plan_name,
            plan_code=terms.plan_code,
            description="Standard group health plan",
        )
        self.store.append(
            tables.PRODUCT_PLAN,
            filter_new_rows(plan, self.store.read(tables.PRODUCT_PLAN), ["plan_code"]),
        )
        rider = {
            "rider_name": "BASE",
            "annualized_premium": 0,
            "description": "Base medical benefit",
        }
        self._insert(
            tables.PRODUCT_RIDER, _with_literal_columns(self._standard_plans(), **rider)
        )

    def account_members(self) -> int:
        book = self._book()
        accounts = book.accounts.filter(
            F.col("company_code") == self.terms.company_code
        ).select("county_fips", "account_id")
        enrolled = rules.build_enrolments(
            self.inputs[STG_PATIENT], book.member_keys, accounts
        )
        return self._insert(
            tables.ACCOUNT_MEMBER,
            enrolled.withColumn("effective_from", F.lit(self.terms.start)),
        )

    def contracts(self) -> int:
        """Load one contract per enrolled member, using their account with the lowest county id."""
        book = self._book()
        accounts = book.read(tables.ACCOUNT).filter(
            F.col("company_code") == self.terms.company_code
        )
        enrolled = lookup_join(
            book.read(tables.ACCOUNT_MEMBER),
            accounts.select("account_id", "county_id"),
            "account_id",
        )
        contracts = (
            enrolled.groupBy("member_id")
            .agg(F.min_by("account_id", "county_id").alias("account_id"))
            .withColumn("contract_number", contract_number(self.terms.contract_prefix))
            .withColumns(rules.group_contract_columns(self.terms))
        )
        return self._insert(
            tables.CONTRACT,
            with_min_value(contracts, self._standard_plans(), "plan_id"),
        )

    def contract_parties(self) -> int:
        book = self._book()
        policyholders = book.member_keys.withColumn(
            "contract_number", contract_number(self.terms.contract_prefix)
        )
        parties = book.contracts.join(policyholders, "contract_number").select(
            "contract_id",
            "member_id",
            F.lit(rules.INSURED).alias("party_role"),
            F.col("effective_date").alias("effective_from"),
        )
        return self._insert(tables.CONTRACT_PARTY, parties)

    def providers(self) -> int:
        staged = self.inputs[STG_PROVIDER]
        return self._load(
            STG_PROVIDER,
            rules.validate_providers(staged),
            tables.PROVIDER,
            rules.providers(staged),
        )

    def diagnosis_codes(self) -> int:
        staged = self.inputs[STG_DXCODE]
        return self._load(
            STG_DXCODE,
            rules.validate_diagnosis_codes(staged),
            tables.DIAGNOSIS_CODE,
            rules.diagnosis_codes(staged),
        )

    def claims(self) -> int:
        """Load claims. Stored claims are immutable: a different submission in a later extract is a DUPLICATE."""
        return self.store_claims(self.judge_claims())

    def judge_claims(self) -> DataFrame:
        """Validate staged claims, adding ``reason`` and ``is_stored`` (matches an existing claim). Computed once."""
        book = self._book()
        staged = self.inputs[STG_CLAIM]
        validated = with_row_ids(rules.judge_claims(staged, book.coverage))
        existing = prefilter_existing(
            book.claims,
            staged.withColumn("claim_number", claim_number()),
            rules.CLAIM_KEY,
        )
        compared = rules.flag_duplicates_against_stored(
            rules.flag_duplicate_claims(validated), existing
        )
        flags = compared.select(
            ROW_ID,
            (F.col("reason") == rules.DUPLICATE).alias("_lost"),
            F.isnotnull("claim_id").alias("is_stored"),
        )
        flagged = with_flags(validated, flags.filter("_lost OR is_stored"))
        return flagged.withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_lost"), rules.DUPLICATE))
        ).drop("_lost")

    def store_claims(self, validated: DataFrame) -> int:
        """Insert new valid claims and quarantine the rejected rows."""
        new_claims = rules.filter_accepted(validated).filter("NOT is_stored")
        providers = self._book().providers.select("npi", "provider_id")
        enriched = rules.with_provider(new_claims, self.inputs[STG_PROVIDER], providers)
        return self._with_quarantine(
            STG_CLAIM,
            validated,
            lambda transaction: transaction.append(
                tables.CLAIM, enriched, regroup=False
            ),
        )

    def claim_diagnoses(self) -> int:
        book = self._book()
        claims = book.claims.select(*rules.CLAIM_KEY, "claim_id")
        validated = rules.validate_claim_diagnoses(
            self.inputs[STG_CLAIMDX], claims, book.code_keys
        )
        validated = materialize(validated.drop("claim_number"))
        diagnoses = (
            rules.filter_accepted(validated)
            .select(*tables.CLAIM_DIAGNOSIS.key)
            .distinct()
        )
        return self._load(STG_CLAIMDX, validated, tables.CLAIM_DIAGNOSIS, diagnoses)

    def chronic_conditions(self) -> int:
        book = self._book()
        validated = materialize(
            rules.validate_conditions(
                self.inputs[STG_CHRONIC], book.member_keys, book.code_keys
            )
        )
        conditions = rules.merge_condition_episodes(
            rules.filter_accepted(validated), tables.CHRONIC_CONDITION.key
        )
        return self._load(STG_CHRONIC, validated, tables.CHRONIC_CONDITION, conditions)

    def statistics(self) -> int:
        """Refresh column statistics for loaded tables that have changed since they were last profiled."""
        snapshot = self.store.snapshot()
        versions = {
            table.name: "".join(snapshot.folders(table)[-1:])
            for table in tables.LOADED_TABLES
        }
        version = F.create_map(
            *(F.lit(text) for pair in versions.items() for text in pair)
        )[F.col("table_name")]
        profiles, unchanged = [], set()
        if snapshot.has(tables.TABLE_STATISTICS):
            profiles.append(
                snapshot.read(tables.TABLE_STATISTICS).filter(
                    F.col("last_write") == version
                )
            )
            unchanged = {name for (name,) in profiles[0].select("table_name").collect()}
        changed = {
            table.name: snapshot.read(table)
            for table in tables.LOADED_TABLES
            if table.name not in unchanged
        }
        if not changed:
            return 0
        profiles.append(approximate_profile(changed).withColumn("last_write", version))
        return self.store.replace(
            tables.TABLE_STATISTICS, union_all(profiles).hint("rebalance")
        )

    def _book(self) -> StoredBook:
        return StoredBook(self.store.snapshot())

    def _standard_plans(self) -> DataFrame:
        return (
            self.store.read(tables.PRODUCT_PLAN)
            .filter(F.col("plan_code") == self.terms.plan_code)
            .select("plan_id")
        )

    def _product(self) -> DataFrame:
        """Return the health product, inserting it first if it does not exist."""
        product = create_local_df(
            self.store.spark,
            [(self.terms.line_of_business,)],
            "line_of_business STRING",
        )
        self._insert(
            tables.PRODUCT,
            _with_literal_columns(product, description="Group health coverage"),
        )
        return self.store.read(tables.PRODUCT).filter(
            F.col("line_of_business") == self.terms.line_of_business
        )

    def _insert(
        self, table: Table, rows: DataFrame, order_by: str | None = None
    ) -> int:
        with self.store.transaction() as transaction:
            return transaction.insert_absent(table, rows, order_by=order_by)

    def _load(
        self, extract: Table, validated: DataFrame, table: Table, rows: DataFrame
    ) -> int:
        return self._with_quarantine(
            extract,
            validated,
            lambda transaction: transaction.insert_absent(table, rows),
        )

    def _with_quarantine(
        self, extract: Table, validated: DataFrame, insert: Callable[[Transaction], int]
    ) -> int:
        """Run ``insert`` and quarantine the extract's rejected rows in a single transaction."""
        rejected = rules.filter_rejected(validated).withColumn(
            "load_name", F.lit(self.name)
        )
        with self.store.transaction() as transaction:
            inserted_count, _ = self.together(
                lambda: insert(transaction),
                lambda: transaction.replace_partition(
                    tables.QUARANTINE_TABLES[extract], self.name, rejected
                ),
            )
        return inserted_count


def _with_literal_columns(rows: DataFrame, **values: object) -> DataFrame:
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})
