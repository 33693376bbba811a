"""Declared schemas of the seven warehouse tables, as Spark DDL.

Reading with a declared schema skips inference, fails fast on a file whose
types drifted, and gives CSV and Parquet inputs the same column types.
Money is decimal(19,4) so that sums are exact; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SALES_FACT = "internet_sales"
PRODUCT = "product_dim"
SUBCATEGORY = "subcategory_dim"
CATEGORY = "category_dim"
CUSTOMER = "customer_dim"
GEOGRAPHY = "geography_dim"
DATE = "date_dim"
PARTNER = "partner_customers"  # another shop's customers, not part of the star

DIMENSIONS = (PRODUCT, SUBCATEGORY, CATEGORY, CUSTOMER, GEOGRAPHY, DATE)
TABLES = (SALES_FACT, *DIMENSIONS)

# The primary key column of each dimension.
DIMENSION_KEYS = {
    PRODUCT: "ProductKey",
    SUBCATEGORY: "ProductSubcategoryKey",
    CATEGORY: "ProductCategoryKey",
    CUSTOMER: "CustomerKey",
    GEOGRAPHY: "GeographyKey",
    DATE: "DateKey",
}

DDL = {
    SALES_FACT: """
        ProductKey bigint, OrderDateKey bigint, DueDateKey bigint, ShipDateKey bigint,
        CustomerKey bigint, PromotionKey int, CurrencyKey int, SalesTerritoryKey int,
        SalesOrderNumber string, SalesOrderLineNumber int, RevisionNumber int,
        OrderQuantity int, UnitPrice decimal(19,4), ExtendedAmount decimal(19,4),
        UnitPriceDiscountPct double, DiscountAmount double,
        ProductStandardCost decimal(19,4), TotalProductCost decimal(19,4),
        SalesAmount decimal(19,4), TaxAmt decimal(19,4), Freight decimal(19,4),
        CarrierTrackingNumber string, CustomerPONumber string,
        OrderDate timestamp_ntz, DueDate timestamp_ntz, ShipDate timestamp_ntz""",
    PRODUCT: """
        ProductKey bigint, ProductAlternateKey string, ProductSubcategoryKey bigint,
        WeightUnitMeasureCode string, SizeUnitMeasureCode string,
        EnglishProductName string, SpanishProductName string, FrenchProductName string,
        StandardCost string, FinishedGoodsFlag boolean, Color string,
        SafetyStockLevel int, ReorderPoint int, ListPrice string, Size string,
        SizeRange string, Weight string, DaysToManufacture int, ProductLine string,
        DealerPrice string, Class string, Style string, ModelName string,
        EnglishDescription string, StartDate timestamp_ntz, EndDate timestamp_ntz,
        Status string""",
    SUBCATEGORY: """
        ProductSubcategoryKey bigint, ProductSubcategoryAlternateKey bigint,
        EnglishProductSubcategoryName string, SpanishProductSubcategoryName string,
        FrenchProductSubcategoryName string, ProductCategoryKey bigint""",
    CATEGORY: """
        ProductCategoryKey bigint, ProductCategoryAlternateKey bigint,
        EnglishProductCategoryName string, SpanishProductCategoryName string,
        FrenchProductCategoryName string""",
    CUSTOMER: """
        CustomerKey bigint, GeographyKey bigint, CustomerAlternateKey string,
        Title string, FirstName string, MiddleName string, LastName string,
        NameStyle boolean, BirthDate string, MaritalStatus string, Suffix string,
        Gender string, EmailAddress string, YearlyIncome decimal(19,4),
        TotalChildren int, NumberChildrenAtHome int, EnglishEducation string,
        SpanishEducation string, FrenchEducation string, EnglishOccupation string,
        SpanishOccupation string, FrenchOccupation string, HouseOwnerFlag string,
        NumberCarsOwned int, AddressLine1 string, AddressLine2 string, Phone string,
        DateFirstPurchase string, CommuteDistance string""",
    GEOGRAPHY: """
        GeographyKey bigint, City string, StateProvinceCode string,
        StateProvinceName string, CountryRegionCode string,
        EnglishCountryRegionName string, SpanishCountryRegionName string,
        FrenchCountryRegionName string, PostalCode string, SalesTerritoryKey int,
        IpAddressLocator string""",
    DATE: """
        DateKey bigint, FullDateAlternateKey date, DayNumberOfWeek int,
        EnglishDayNameOfWeek string, DayNumberOfMonth int, DayNumberOfYear int,
        WeekNumberOfYear int, EnglishMonthName string, MonthNumberOfYear int,
        CalendarQuarter int, CalendarYear int, CalendarSemester int,
        FiscalQuarter int, FiscalYear int, FiscalSemester int""",
    PARTNER: """
        PartnerCustomerKey bigint, FirstName string, LastName string,
        AddressLine1 string, CustomerSince date""",
}


def ddl(table: str) -> str:
    """The declared schema of ``table`` as one-line DDL."""
    return " ".join(DDL[table].split())


def schema(table: str) -> StructType:
    """The declared schema of ``table`` as a StructType."""
    return StructType.fromDDL(ddl(table))
