"""Reference SQL (DuckDB dialect) stating what the batch datasets return.

Used by the test-suite as an independent statement of each dataset: the SQL
runs over the bronze tables registered as views under their own names, and
the DataFrame jobs must return the same rows.  It is written the direct way
(window ``row_number`` per key, ``IN``/``NOT IN`` lookups), not the way the
jobs are planned for scale.  DuckDB has no ``initcap``; ``INITCAP`` below
expands to an equivalent list transform over space-separated words.
"""

from __future__ import annotations


def _initcap(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


SILVER = f"""
s_customers AS (
  SELECT CustomerID,
    {_initcap('trim(FullName)')} AS FullName,
    nullif(lower(trim(Email)), '') AS Email,
    CASE WHEN Phone IS NULL OR trim(Phone) = '' OR length({_digits('Phone')}) < 7 THEN NULL
         WHEN starts_with(trim(Phone), '+') THEN '+' || {_digits('Phone')}
         WHEN starts_with(trim(Phone), '00') THEN '+' || {_digits('substr(trim(Phone), 3)')}
         ELSE {_digits('Phone')} END AS Phone,
    City,
    CASE WHEN upper(trim(Country)) IN ('PE', 'PERU') THEN 'Peru'
         WHEN upper(trim(Country)) IN ('CO', 'COLOMBIA') THEN 'Colombia'
         WHEN upper(trim(Country)) IN ('MX', 'MEXICO') THEN 'Mexico'
         WHEN upper(trim(Country)) IN ('CL', 'CHILE') THEN 'Chile'
         WHEN upper(trim(Country)) IN ('AR', 'ARGENTINA') THEN 'Argentina'
         ELSE {_initcap('trim(Country)')} END AS Country,
    CASE upper(trim(Segment)) WHEN 'REGULAR' THEN 'Regular' WHEN 'VIP' THEN 'VIP'
         WHEN 'PREMIUM' THEN 'Premium' END AS Segment,
    SignupDate, CreatedAt, UpdatedAt, _ingested_at
  FROM raw_customers WHERE CustomerID IS NOT NULL),
p_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY _ingested_at DESC NULLS LAST,
    UpdatedAt DESC NULLS LAST, SKU DESC NULLS LAST, ProductName DESC NULLS LAST,
    Category DESC NULLS LAST, Description DESC NULLS LAST, UnitPrice DESC NULLS LAST,
    Status DESC NULLS LAST, CreatedAt DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
  FROM raw_products WHERE ProductID IS NOT NULL),
s_products AS (
  SELECT ProductID, SKU, {_initcap('trim(ProductName)')} AS ProductName,
    CASE WHEN lower(trim(Category)) IN ('deportes', 'deporte') THEN 'Deportes'
         WHEN lower(trim(Category)) IN ('juguetes', 'juguete') THEN 'Juguetes'
         WHEN lower(trim(Category)) = 'electronica' THEN 'Electrónica'
         WHEN lower(trim(Category)) = 'hogar' THEN 'Hogar'
         WHEN lower(trim(Category)) = 'moda' THEN 'Moda'
         WHEN lower(trim(Category)) = 'belleza' THEN 'Belleza'
         WHEN lower(trim(Category)) = 'libros' THEN 'Libros'
         ELSE {_initcap('trim(Category)')} END AS Category,
    Description,
    CASE WHEN UnitPrice < 0 THEN NULL ELSE UnitPrice END AS UnitPrice,
    coalesce(UnitPrice < 0, false) AS had_invalid_price,
    CASE WHEN upper(trim(Status)) = 'ACTIVE' THEN 'Active'
         WHEN upper(trim(Status)) IN ('DISCONTINUED', 'DISC') THEN 'Discontinued' END AS Status,
    CreatedAt, UpdatedAt, _ingested_at
  FROM p_ranked WHERE rn = 1),
o_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY _ingested_at DESC NULLS LAST,
    UpdatedAt DESC NULLS LAST, CustomerID DESC NULLS LAST, OrderDate DESC NULLS LAST,
    Channel DESC NULLS LAST, Status DESC NULLS LAST, TotalAmount DESC NULLS LAST,
    CreatedAt DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
  FROM raw_orders WHERE OrderID IS NOT NULL),
s_orders AS (
  SELECT OrderID, CustomerID, OrderDate,
    CASE upper(trim(replace(Channel, '_', ' '))) WHEN 'WEB' THEN 'Web' WHEN 'APP' THEN 'App'
         WHEN 'TIENDA' THEN 'Tienda' WHEN 'TIENDA FISICA' THEN 'Tienda' END AS Channel,
    CASE upper(trim(Status)) WHEN 'PENDING' THEN 'Pending' WHEN 'COMPLETED' THEN 'Completed'
         WHEN 'CANCELLED' THEN 'Cancelled' WHEN 'SHIPPED' THEN 'Shipped' END AS Status,
    TotalAmount, CreatedAt, UpdatedAt, _ingested_at
  FROM o_ranked
  WHERE rn = 1 AND CustomerID IN (SELECT CustomerID FROM raw_customers WHERE CustomerID IS NOT NULL)),
i_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderItemID ORDER BY _ingested_at DESC NULLS LAST,
    OrderID DESC NULLS LAST, ProductID DESC NULLS LAST, Quantity DESC NULLS LAST,
    UnitPrice DESC NULLS LAST, CreatedAt DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
  FROM raw_order_items WHERE OrderItemID IS NOT NULL),
i_checked AS (
  SELECT OrderItemID, OrderID, ProductID, Quantity, UnitPrice, CreatedAt, _ingested_at
  FROM i_ranked
  WHERE rn = 1 AND OrderID IN (SELECT OrderID FROM s_orders)
    AND ProductID IN (SELECT ProductID FROM s_products)),
s_items AS (SELECT * FROM i_checked WHERE Quantity > 0),
pay_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PaymentID ORDER BY _ingested_at DESC NULLS LAST,
    UpdatedAt DESC NULLS LAST, OrderID DESC NULLS LAST, PaymentMethod DESC NULLS LAST,
    Amount DESC NULLS LAST, Status DESC NULLS LAST, PaymentDate DESC NULLS LAST,
    CreatedAt DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
  FROM raw_payments WHERE PaymentID IS NOT NULL),
s_payments AS (
  SELECT p.PaymentID, p.OrderID,
    CASE upper(trim(replace(p.PaymentMethod, '_', ' '))) WHEN 'CREDIT CARD' THEN 'Credit Card'
         WHEN 'DEBIT CARD' THEN 'Debit Card' WHEN 'PAYPAL' THEN 'PayPal'
         WHEN 'CASH' THEN 'Cash' WHEN 'EFECTIVO' THEN 'Cash' END AS PaymentMethod,
    p.Amount,
    CASE upper(trim(p.Status)) WHEN 'APPROVED' THEN 'Approved' WHEN 'PENDING' THEN 'Pending'
         WHEN 'FAILED' THEN 'Failed' WHEN 'REFUNDED' THEN 'Refunded' END AS Status,
    p.PaymentDate, p.CreatedAt, p.UpdatedAt,
    CAST(row_number() OVER (PARTITION BY p.OrderID ORDER BY p.CreatedAt, p.PaymentID) AS INTEGER)
      AS payment_attempt_number,
    coalesce(abs(p.Amount - o.TotalAmount) > 0.01, false) AS amount_mismatch_flag,
    p._ingested_at
  FROM pay_ranked p JOIN s_orders o ON p.OrderID = o.OrderID WHERE p.rn = 1),
t_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TicketID ORDER BY _ingested_at DESC NULLS LAST,
    UpdatedAt DESC NULLS LAST, CustomerID DESC NULLS LAST, Subject DESC NULLS LAST,
    Body DESC NULLS LAST, Status DESC NULLS LAST, Priority DESC NULLS LAST,
    CreatedAt DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
  FROM raw_support_tickets WHERE TicketID IS NOT NULL),
s_tickets AS (
  SELECT TicketID, CustomerID, Subject, Body,
    CASE upper(trim(replace(Status, '_', ' '))) WHEN 'OPEN' THEN 'Open'
         WHEN 'IN PROGRESS' THEN 'In Progress' WHEN 'CLOSED' THEN 'Closed' END AS Status,
    CASE upper(trim(Priority)) WHEN 'LOW' THEN 'Low' WHEN 'MEDIUM' THEN 'Medium'
         WHEN 'HIGH' THEN 'High' WHEN 'URGENTE' THEN 'High' WHEN 'ALTA' THEN 'High' END AS Priority,
    CreatedAt, UpdatedAt, _ingested_at
  FROM t_ranked
  WHERE rn = 1 AND CustomerID IN (SELECT CustomerID FROM raw_customers WHERE CustomerID IS NOT NULL)),
c_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID, UpdatedAt ORDER BY _ingested_at DESC NULLS LAST,
    FullName DESC NULLS LAST, Email DESC NULLS LAST, Phone DESC NULLS LAST, City DESC NULLS LAST,
    Country DESC NULLS LAST, Segment DESC NULLS LAST, SignupDate DESC NULLS LAST,
    CreatedAt DESC NULLS LAST) AS rn
  FROM s_customers WHERE UpdatedAt IS NOT NULL),
d_customer AS (
  SELECT CustomerID, FullName, Email, Phone, City, Country, Segment, SignupDate, CreatedAt, UpdatedAt,
    UpdatedAt AS __START_AT,
    lead(UpdatedAt) OVER (PARTITION BY CustomerID ORDER BY UpdatedAt) AS __END_AT
  FROM c_ranked WHERE rn = 1),
d_current AS (
  SELECT CustomerID, FullName, Email, Phone, City, Country, Segment, SignupDate
  FROM d_customer WHERE __END_AT IS NULL),
d_product AS (
  SELECT ProductID, SKU, ProductName, Category, Description, UnitPrice AS CurrentUnitPrice, Status,
    CreatedAt, UpdatedAt FROM s_products),
d_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateSK, CAST(d AS DATE) AS Date,
    year(d) AS Year, quarter(d) AS Quarter, month(d) AS Month, monthname(d) AS MonthName,
    day(d) AS Day, dayofweek(d) + 1 AS DayOfWeek, dayname(d) AS DayName,
    dayofweek(d) IN (0, 6) AS IsWeekend
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)),
f_orders AS (
  SELECT i.OrderItemID, i.OrderID, coalesce(o.CustomerID, -1) AS CustomerID, i.ProductID,
    coalesce(CAST(strftime(o.OrderDate, '%Y%m%d') AS INTEGER), -1) AS OrderDateSK, o.OrderDate,
    o.Channel, o.Status AS OrderStatus, i.Quantity, i.UnitPrice AS HistoricalUnitPrice,
    CAST(round(i.Quantity * i.UnitPrice, 2) AS DECIMAL(21, 2)) AS LineTotalAmount,
    o.TotalAmount AS OrderTotalAmount, o.CreatedAt
  FROM s_items i JOIN s_orders o ON i.OrderID = o.OrderID),
seg_changes AS (
  SELECT CustomerID, FullName, Segment AS LastSegment, nxt AS NewSegment, __START_AT AS StartDate,
    __END_AT AS EndDate, nxt_start AS ChangeDate
  FROM (SELECT *, lead(Segment) OVER w AS nxt, lead(__START_AT) OVER w AS nxt_start
        FROM d_customer WINDOW w AS (PARTITION BY CustomerID ORDER BY __START_AT))
  WHERE nxt_start IS NOT NULL AND Segment IS NOT NULL AND nxt IS NOT NULL AND Segment <> nxt),
f_tickets AS (
  SELECT TicketID, coalesce(CustomerID, -1) AS CustomerID,
    coalesce(CAST(strftime(CreatedAt, '%Y%m%d') AS INTEGER), -1) AS CreatedDateSK,
    CreatedAt, UpdatedAt, Subject, Status AS TicketStatus, Priority,
    CASE WHEN Status IN ('Closed', 'Resolved') AND UpdatedAt IS NOT NULL THEN
      CAST(round(CAST(epoch(UpdatedAt)::BIGINT - epoch(CreatedAt)::BIGINT AS DECIMAL(20, 0)) / 86400, 2)
           AS DOUBLE) END AS ResolutionTimeDays
  FROM s_tickets)
"""

_AUDIT = "*"

# Final SELECT of each dataset over the shared CTEs above.
SELECTS = {
    "silver_customers": f"SELECT {_AUDIT} FROM s_customers",
    "silver_products": f"SELECT {_AUDIT} FROM s_products",
    "silver_orders": f"SELECT {_AUDIT} FROM s_orders",
    "silver_order_items": f"SELECT {_AUDIT} FROM s_items",
    "silver_payments": f"SELECT {_AUDIT} FROM s_payments",
    "silver_support_tickets": f"SELECT {_AUDIT} FROM s_tickets",
    "dim_customer": "SELECT * FROM d_customer",
    "dim_customer_current": "SELECT * FROM d_current",
    "dim_product": "SELECT * FROM d_product",
    "dim_date": "SELECT * FROM d_date",
    "fact_orders": "SELECT * FROM f_orders",
    "fact_order_items": """SELECT OrderItemID, OrderID, ProductID, Quantity, UnitPrice,
        CAST(round(Quantity * UnitPrice, 2) AS DECIMAL(21, 2)) AS LineTotalAmount, CreatedAt FROM s_items""",
    "fact_payments": """SELECT PaymentID, OrderID,
        coalesce(CAST(strftime(PaymentDate, '%Y%m%d') AS INTEGER), -1) AS PaymentDateSK, PaymentDate,
        PaymentMethod, Amount, Status AS PaymentStatus, CreatedAt FROM s_payments""",
    "fact_support_tickets": "SELECT * FROM f_tickets",
    "fact_order_headers": """SELECT o.OrderID, o.CustomerID, o.OrderDate,
        coalesce(CAST(strftime(o.OrderDate, '%Y%m%d') AS INTEGER), -1) AS OrderDateSK, o.Channel,
        o.Status AS OrderStatus, o.TotalAmount, d.Segment AS CustomerSegment, d.City AS CustomerCity,
        d.Country AS CustomerCountry
      FROM s_orders o LEFT JOIN d_customer d ON o.CustomerID = d.CustomerID
        AND d.__START_AT <= o.OrderDate AND (d.__END_AT IS NULL OR o.OrderDate < d.__END_AT)""",
    "customer_segment_changes": "SELECT * FROM seg_changes",
    "ordered_segment_history": "SELECT * FROM seg_changes ORDER BY CustomerID, StartDate",
    "customer_versions_lookup": "SELECT * FROM d_customer WHERE CustomerID = 2",
    "kpi_total_revenue": "SELECT CAST(sum(TotalAmount) AS DECIMAL(22, 2)) AS TotalRevenue FROM s_orders",
    "kpi_average_order_value": """SELECT CAST(sum(TotalAmount) / nullif(count(DISTINCT OrderID), 0) AS DOUBLE)
        AS AverageOrderValue FROM s_orders""",
    "kpi_total_orders": "SELECT count(DISTINCT OrderID) AS TotalOrders FROM s_orders",
    "kpi_open_tickets": "SELECT count(*) FILTER (WHERE Status = 'Open') AS OpenTickets FROM s_tickets",
    "kpi_avg_resolution_days": "SELECT avg(ResolutionTimeDays) AS AvgResolutionDays FROM f_tickets",
    "revenue_by_channel": """SELECT Channel, CAST(sum(TotalAmount) AS DECIMAL(22, 2)) AS Revenue,
        count(*) AS Orders FROM s_orders GROUP BY Channel""",
    "revenue_by_month": """SELECT d.Month, d.MonthName, CAST(sum(o.TotalAmount) AS DECIMAL(22, 2)) AS Revenue,
        count(*) AS Orders FROM s_orders o JOIN d_date d ON CAST(o.OrderDate AS DATE) = d.Date
        GROUP BY d.Month, d.MonthName""",
    "revenue_by_year": """SELECT d.Year, CAST(sum(o.TotalAmount) AS DECIMAL(22, 2)) AS Revenue,
        count(*) AS Orders FROM s_orders o JOIN d_date d ON CAST(o.OrderDate AS DATE) = d.Date
        GROUP BY d.Year""",
    "customers_by_country": "SELECT Country, count(*) AS Customers FROM d_current GROUP BY Country",
    "customers_by_segment": "SELECT Segment, count(*) AS Customers FROM d_current GROUP BY Segment",
    "orders_by_category": """SELECT p.Category, count(DISTINCT f.OrderID) AS Orders
        FROM f_orders f JOIN d_product p ON f.ProductID = p.ProductID GROUP BY p.Category""",
    "top_products": """SELECT CAST(row_number() OVER (ORDER BY UnitsSold DESC, ProductName ASC NULLS LAST)
          AS INTEGER) AS Rank, ProductName, UnitsSold
        FROM (SELECT p.ProductName, CAST(sum(f.Quantity) AS BIGINT) AS UnitsSold
              FROM f_orders f JOIN d_product p ON f.ProductID = p.ProductID GROUP BY p.ProductName)
        ORDER BY Rank LIMIT 10""",
    "top_customers_by_revenue": """SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, CustomerID)
          AS INTEGER) AS Rank, CustomerID, Revenue, Orders
        FROM (SELECT CustomerID, CAST(sum(TotalAmount) AS DECIMAL(22, 2)) AS Revenue, count(*) AS Orders
              FROM s_orders GROUP BY CustomerID HAVING sum(TotalAmount) IS NOT NULL)
        ORDER BY Rank LIMIT 20""",
    "segment_migration_matrix": """SELECT year(ChangeDate) AS Year, LastSegment, NewSegment,
        count(*) AS Changes, count(DISTINCT CustomerID) AS Customers
        FROM seg_changes GROUP BY ALL""",
    "payment_method_summary": """SELECT PaymentMethod, Status, count(*) AS Payments,
        CAST(sum(Amount) AS DECIMAL(22, 2)) AS Amount, count(DISTINCT OrderID) AS Orders,
        count(*) FILTER (WHERE payment_attempt_number > 1) AS Retries,
        count(*) FILTER (WHERE amount_mismatch_flag) AS Mismatches
        FROM s_payments GROUP BY ALL""",
    "daily_orders_by_channel": """SELECT CAST(OrderDate AS DATE) AS OrderDay, Channel, count(*) AS Orders,
        CAST(sum(TotalAmount) AS DECIMAL(22, 2)) AS Revenue,
        count(*) FILTER (WHERE Status = 'Cancelled') AS Cancelled FROM s_orders GROUP BY ALL""",
    "ticket_resolution_by_priority": """SELECT Priority, CAST(date_trunc('month', CreatedAt) AS DATE) AS MonthStart,
        count(*) AS ClosedTickets, avg(ResolutionTimeDays) AS AvgResolutionDays,
        max(ResolutionTimeDays) AS MaxResolutionDays
        FROM f_tickets WHERE ResolutionTimeDays IS NOT NULL GROUP BY ALL""",
    "monthly_category_revenue": """SELECT CAST(date_trunc('month', f.OrderDate) AS DATE) AS MonthStart,
        p.Category, CAST(sum(f.LineTotalAmount) AS DECIMAL(31, 2)) AS LineRevenue,
        CAST(sum(f.Quantity) AS BIGINT) AS Units, count(DISTINCT f.OrderID) AS Orders
        FROM f_orders f JOIN d_product p ON f.ProductID = p.ProductID GROUP BY ALL""",
    "orders_without_payment": """SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount FROM s_orders
        WHERE OrderID NOT IN (SELECT OrderID FROM s_payments)""",
    "payment_retry_outcomes": """WITH f AS (
        SELECT p.PaymentMethod, p.CreatedAt, (SELECT min(q.payment_attempt_number) FROM s_payments q
          WHERE q.OrderID = p.OrderID AND q.payment_attempt_number > p.payment_attempt_number
            AND q.Status = 'Approved') AS again, p.OrderID
        FROM s_payments p WHERE p.Status = 'Failed')
      SELECT f.PaymentMethod, count(*) AS FailedAttempts, count(f.again) AS Recovered,
        count(f.again) / count(*) AS RecoveryRate,
        avg((epoch_us(q.CreatedAt) - epoch_us(f.CreatedAt)) / 3.6e9) AS AvgHoursToApproval
      FROM f LEFT JOIN s_payments q ON q.OrderID = f.OrderID AND q.payment_attempt_number = f.again
      GROUP BY f.PaymentMethod""",
    "repeat_purchase_rate": """WITH o AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY OrderDate, OrderID)
        AS rn FROM s_orders WHERE OrderDate IS NOT NULL),
      b AS (SELECT a.CustomerID, EXISTS (SELECT 1 FROM o WHERE o.CustomerID = a.CustomerID AND o.rn > 1
        AND o.OrderDate <= a.OrderDate + INTERVAL 2160 HOUR) AS again FROM o a WHERE a.rn = 1)
      SELECT CAST(date_trunc('month', c.SignupDate) AS DATE) AS CohortMonth, count(*) AS Buyers,
        count(*) FILTER (WHERE again) AS RepeatBuyers, count(*) FILTER (WHERE again) / count(*) AS RepeatRate
      FROM d_current c JOIN b ON b.CustomerID = c.CustomerID WHERE c.SignupDate IS NOT NULL GROUP BY 1""",
    "order_fulfilment_times": """WITH r AS (
        SELECT OrderID, upper(trim(Status)) AS s, min(UpdatedAt) AS t FROM raw_orders
        WHERE UpdatedAt IS NOT NULL GROUP BY ALL),
      j AS (SELECT o.Channel, o.OrderDate, s.t AS shipped, c.t AS completed, x.t AS cancelled FROM s_orders o
        LEFT JOIN r s ON s.OrderID = o.OrderID AND s.s = 'SHIPPED'
        LEFT JOIN r c ON c.OrderID = o.OrderID AND c.s = 'COMPLETED'
        LEFT JOIN r x ON x.OrderID = o.OrderID AND x.s = 'CANCELLED')
      SELECT Channel, CAST(date_trunc('month', OrderDate) AS DATE) AS OrderMonth, count(*) AS Orders,
        count(shipped) AS Shipped, count(completed) AS Completed, count(cancelled) AS Cancelled,
        avg((epoch_us(shipped) - epoch_us(OrderDate)) / 8.64e10) AS AvgDaysToShip,
        avg((epoch_us(completed) - epoch_us(OrderDate)) / 8.64e10) AS AvgDaysToComplete
      FROM j GROUP BY 1, 2""",
    "list_price_deviation": """WITH r AS (
        SELECT *, row_number() OVER (PARTITION BY ProductID, UpdatedAt ORDER BY _ingested_at DESC NULLS LAST,
          SKU DESC NULLS LAST, ProductName DESC NULLS LAST, Category DESC NULLS LAST, Description DESC NULLS LAST,
          UnitPrice DESC NULLS LAST) AS rn
        FROM raw_products WHERE ProductID IS NOT NULL AND UpdatedAt IS NOT NULL),
      l AS (SELECT f.ProductID, f.Quantity, f.HistoricalUnitPrice AS sold,
          (SELECT arg_max(coalesce(r.UnitPrice, -1), r.UpdatedAt) FROM r
           WHERE r.rn = 1 AND r.ProductID = f.ProductID AND r.UpdatedAt <= f.OrderDate) AS listed
        FROM f_orders f),
      c AS (SELECT *, coalesce(listed >= 0 AND sold IS NOT NULL, false) AS ok FROM l)
      SELECT ProductID, count(*) AS Lines, count(*) FILTER (WHERE ok) AS ComparedLines,
        coalesce(sum(Quantity * listed) FILTER (WHERE ok), 0) AS ListAmount,
        coalesce(sum(Quantity * sold) FILTER (WHERE ok), 0) AS SoldAmount,
        coalesce(sum(Quantity * (sold - listed)) FILTER (WHERE ok), 0) AS Deviation
      FROM c GROUP BY ProductID""",
    "products_bought_together": """WITH b AS (SELECT DISTINCT OrderID, ProductID FROM f_orders),
      n AS (SELECT ProductID, count(*) AS n FROM b GROUP BY ProductID)
      SELECT x.ProductID AS ProductA, y.ProductID AS ProductB, count(*) AS Orders, any_value(p.n) AS OrdersA,
        any_value(q.n) AS OrdersB,
        count(*) * (SELECT count(DISTINCT OrderID) FROM b) / CAST(any_value(p.n) * any_value(q.n) AS DOUBLE) AS Lift
      FROM b x JOIN b y ON x.OrderID = y.OrderID AND x.ProductID < y.ProductID
        JOIN n p ON p.ProductID = x.ProductID JOIN n q ON q.ProductID = y.ProductID
      GROUP BY x.ProductID, y.ProductID""",
    # The books of every month end, each computed on its own from the rows known then.
    "revenue_restatements": """WITH ends AS (
        SELECT unnest(generate_series(
          (SELECT date_trunc('month', min(_ingested_at AT TIME ZONE 'UTC')) FROM raw_orders),
          (SELECT date_trunc('month', greatest((SELECT max(_ingested_at AT TIME ZONE 'UTC') FROM raw_orders),
             (SELECT max(_ingested_at AT TIME ZONE 'UTC') FROM raw_customers)))), INTERVAL 1 MONTH)) AS m),
      v AS (SELECT e.m, o.*, row_number() OVER (PARTITION BY e.m, o.OrderID ORDER BY o._ingested_at DESC,
            o.UpdatedAt DESC NULLS LAST, o.CustomerID DESC NULLS LAST, o.OrderDate DESC NULLS LAST,
            o.Channel DESC NULLS LAST, o.Status DESC NULLS LAST, o.TotalAmount DESC NULLS LAST) AS rn
        FROM ends e JOIN raw_orders o ON o._ingested_at AT TIME ZONE 'UTC' < e.m + INTERVAL 1 MONTH
        WHERE o.OrderID IS NOT NULL),
      c AS (SELECT CustomerID, min(_ingested_at) AT TIME ZONE 'UTC' AS since FROM raw_customers GROUP BY CustomerID),
      b AS (SELECT date_trunc('month', v.OrderDate AT TIME ZONE 'UTC') AS om, v.m, count(*) AS n,
          coalesce(sum(v.TotalAmount), 0) AS r
        FROM v JOIN c ON c.CustomerID = v.CustomerID AND c.since < v.m + INTERVAL 1 MONTH
        WHERE v.rn = 1 AND v.OrderDate IS NOT NULL GROUP BY ALL),
      g AS (SELECT o.om, e.m, coalesce(b.n, 0) AS n, coalesce(b.r, 0) AS r
        FROM (SELECT DISTINCT om FROM b) o CROSS JOIN ends e LEFT JOIN b ON b.om = o.om AND b.m = e.m),
      d AS (SELECT *, lag(n, 1, 0) OVER w AS n0, lag(r, 1, 0) OVER w AS r0 FROM g
        WINDOW w AS (PARTITION BY om ORDER BY m))
      SELECT CAST(om AS DATE) AS OrderMonth, CAST(m AS DATE) AS KnownMonth, n AS Orders, r AS Revenue,
        r - r0 AS RevenueChange FROM d WHERE n <> n0 OR r <> r0""",
}

SELECTS.update({
    "dashboard_measures": """SELECT
        (SELECT CAST(sum(TotalAmount) AS DECIMAL(22, 2)) FROM s_orders) AS TotalRevenue,
        (SELECT CAST(sum(TotalAmount) / nullif(count(DISTINCT OrderID), 0) AS DOUBLE) FROM s_orders)
          AS AverageOrderValue,
        (SELECT count(DISTINCT OrderID) FROM s_orders) AS TotalOrders,
        (SELECT count(*) FILTER (WHERE Status = 'Open') FROM s_tickets) AS OpenTickets,
        (SELECT avg(ResolutionTimeDays) FROM f_tickets) AS AvgResolutionDays""",
    "revenue_by_segment_at_order_time": """SELECT year(o.OrderDate) AS Year, d.Segment AS CustomerSegment,
        count(*) AS Orders, CAST(sum(o.TotalAmount) AS DECIMAL(22, 2)) AS Revenue
      FROM s_orders o LEFT JOIN d_customer d ON o.CustomerID = d.CustomerID
        AND d.__START_AT <= o.OrderDate AND (d.__END_AT IS NULL OR o.OrderDate < d.__END_AT)
      GROUP BY ALL""",
    "ticket_days_to_update": """SELECT TicketID, Status,
        CAST(round(CAST(epoch(UpdatedAt)::BIGINT - epoch(CreatedAt)::BIGINT AS DECIMAL(20, 0)) / 86400, 2)
             AS DOUBLE) AS DaysToUpdate FROM s_tickets""",
    "ticket_backlog_by_priority": """SELECT Priority, Status, count(*) AS Tickets, min(CreatedAt) AS OldestCreatedAt,
        avg((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(CreatedAt)) / 86400000000.0) AS AvgAgeDays
      FROM s_tickets WHERE Status IN ('Open', 'In Progress')
        AND CreatedAt <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL""",
    "reconcile_order_totals": """SELECT o.OrderID, o.TotalAmount, coalesce(l.n, 0) AS LineCount, l.t AS LinesTotal,
        CAST(o.TotalAmount - l.t AS DECIMAL(33, 2)) AS Difference,
        CASE WHEN coalesce(l.n, 0) = 0 THEN 'no_lines' WHEN o.TotalAmount IS NULL THEN 'null_total'
             WHEN o.TotalAmount - l.t = 0 THEN 'match' ELSE 'mismatch' END AS status
      FROM s_orders o LEFT JOIN (SELECT OrderID, count(*) AS n,
          CAST(sum(CASE WHEN UnitPrice IS NOT NULL THEN Quantity * UnitPrice END) AS DECIMAL(32, 2)) AS t
        FROM s_items GROUP BY OrderID) l ON o.OrderID = l.OrderID""",
    "order_payment_reconciliation": """SELECT o.OrderID, o.TotalAmount, coalesce(p.n, 0) AS Payments,
        coalesce(p.a, 0) AS Approved, CAST(coalesce(p.paid, 0) AS DECIMAL(22, 2)) AS PaidAmount,
        CAST(o.TotalAmount - coalesce(p.paid, 0) AS DECIMAL(23, 2)) AS Balance,
        CASE WHEN o.TotalAmount IS NULL THEN 'unknown' WHEN coalesce(p.a, 0) = 0 THEN 'unpaid'
             WHEN abs(o.TotalAmount - coalesce(p.paid, 0)) <= 0.01 THEN 'paid'
             WHEN o.TotalAmount - coalesce(p.paid, 0) > 0.01 THEN 'underpaid' ELSE 'overpaid' END AS state
      FROM s_orders o LEFT JOIN (SELECT OrderID, count(*) AS n, count(*) FILTER (WHERE Status = 'Approved') AS a,
          sum(Amount) FILTER (WHERE Status = 'Approved') AS paid FROM s_payments GROUP BY OrderID) p
        ON o.OrderID = p.OrderID""",
    "customer_360": """SELECT c.CustomerID, c.FullName, c.Country, c.Segment, coalesce(o.n, 0) AS Orders,
        CAST(coalesce(o.rev, 0) AS DECIMAL(22, 2)) AS Revenue, o.first_o AS FirstOrderDate,
        o.last_o AS LastOrderDate, coalesce(t.n, 0) AS Tickets, coalesce(t.open_n, 0) AS OpenTickets,
        coalesce(s.n, 0) AS SegmentChanges
      FROM d_current c
      LEFT JOIN (SELECT CustomerID, count(*) AS n, sum(TotalAmount) AS rev, min(OrderDate) AS first_o,
                 max(OrderDate) AS last_o FROM s_orders GROUP BY CustomerID) o ON c.CustomerID = o.CustomerID
      LEFT JOIN (SELECT CustomerID, count(*) AS n,
                 count(*) FILTER (WHERE Status IN ('Open', 'In Progress')) AS open_n
                 FROM s_tickets GROUP BY CustomerID) t ON c.CustomerID = t.CustomerID
      LEFT JOIN (SELECT CustomerID, count(*) AS n FROM seg_changes GROUP BY CustomerID) s
        ON c.CustomerID = s.CustomerID""",
    "signup_cohort_retention": """WITH cohort AS (
        SELECT CustomerID, CAST(date_trunc('month', SignupDate) AS DATE) AS CohortMonth
        FROM d_current WHERE SignupDate IS NOT NULL),
      sizes AS (SELECT CohortMonth, count(*) AS CohortSize FROM cohort GROUP BY CohortMonth),
      active AS (
        SELECT c.CohortMonth, CAST(date_diff('month', c.CohortMonth,
                 CAST(date_trunc('month', o.OrderDate) AS DATE)) AS INTEGER) AS MonthOffset, c.CustomerID
        FROM cohort c JOIN s_orders o ON o.CustomerID = c.CustomerID WHERE o.OrderDate IS NOT NULL)
      SELECT a.CohortMonth, a.MonthOffset, count(DISTINCT a.CustomerID) AS ActiveCustomers, s.CohortSize
      FROM active a JOIN sizes s ON a.CohortMonth = s.CohortMonth WHERE a.MonthOffset >= 0
      GROUP BY a.CohortMonth, a.MonthOffset, s.CohortSize""",
    "discontinued_product_sales": """SELECT p.ProductID, p.ProductName, count(*) AS Lines,
        CAST(sum(f.Quantity) AS BIGINT) AS Units, CAST(sum(f.LineTotalAmount) AS DECIMAL(31, 2)) AS Revenue,
        max(f.OrderDate) AS LastOrderDate
      FROM d_product p JOIN f_orders f ON f.ProductID = p.ProductID
      WHERE p.Status = 'Discontinued' AND f.OrderDate > p.UpdatedAt GROUP BY p.ProductID, p.ProductName""",
    "order_lines_enriched": """SELECT f.OrderItemID, f.OrderID, f.OrderDate, d.Year, d.Month, f.Channel,
        f.OrderStatus, f.ProductID, p.ProductName, p.Category, f.CustomerID, c.Country, c.Segment,
        f.Quantity, f.LineTotalAmount
      FROM f_orders f LEFT JOIN d_date d ON d.DateSK = f.OrderDateSK
      LEFT JOIN d_product p ON p.ProductID = f.ProductID
      LEFT JOIN d_current c ON c.CustomerID = f.CustomerID""",
    "tracked_attribute_history": """SELECT CustomerID, FullName, Email, Phone, City, Country, Segment, __START_AT,
        lead(__START_AT) OVER (PARTITION BY CustomerID ORDER BY __START_AT) AS __END_AT
      FROM (SELECT *, lag(__START_AT) OVER w AS prev_start, lag(Segment) OVER w AS ps, lag(City) OVER w AS pc,
                   lag(Country) OVER w AS pco
            FROM d_customer WINDOW w AS (PARTITION BY CustomerID ORDER BY __START_AT))
      WHERE prev_start IS NULL OR Segment IS DISTINCT FROM ps OR City IS DISTINCT FROM pc
        OR Country IS DISTINCT FROM pco""",
    "dim_date_from_data": """WITH b AS (
        SELECT min(d) AS lo, max(d) AS hi FROM (
          SELECT CAST(OrderDate AS DATE) AS d FROM s_orders
          UNION ALL SELECT CAST(PaymentDate AS DATE) FROM s_payments
          UNION ALL SELECT CAST(CreatedAt AS DATE) FROM s_tickets) WHERE d IS NOT NULL)
      SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateSK, CAST(d AS DATE) AS Date, year(d) AS Year,
        quarter(d) AS Quarter, month(d) AS Month, monthname(d) AS MonthName, day(d) AS Day,
        dayofweek(d) + 1 AS DayOfWeek, dayname(d) AS DayName, dayofweek(d) IN (0, 6) AS IsWeekend
      FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM b WHERE lo IS NOT NULL)""",
    "duplicate_attribute_report": """SELECT 'email' AS attribute, Email AS value, count(DISTINCT CustomerID) AS key_count,
        list_sort(list(DISTINCT CustomerID)) AS keys FROM d_current WHERE Email IS NOT NULL
        GROUP BY Email HAVING count(DISTINCT CustomerID) >= 2
      UNION ALL
      SELECT 'sku', SKU, count(DISTINCT ProductID), list_sort(list(DISTINCT ProductID)) FROM s_products
        WHERE SKU IS NOT NULL GROUP BY SKU HAVING count(DISTINCT ProductID) >= 2""",
    "late_customer_changes": """WITH r AS (SELECT DISTINCT CustomerID, UpdatedAt, _ingested_at FROM s_customers
                 WHERE UpdatedAt IS NOT NULL),
      l AS (SELECT a.CustomerID, a.UpdatedAt, a._ingested_at,
              (SELECT max(b.UpdatedAt) FROM r b WHERE b.CustomerID = a.CustomerID
                 AND b._ingested_at < a._ingested_at) AS newer_updated_at FROM r a)
      SELECT l.CustomerID, l.UpdatedAt, l._ingested_at, l.newer_updated_at,
        CAST(floor((epoch_us(l._ingested_at) - (SELECT min(epoch_us(b._ingested_at)) FROM r b
            WHERE b.CustomerID = l.CustomerID AND b.UpdatedAt = l.newer_updated_at)) / 86400000000) AS INTEGER)
          AS delay_days
      FROM l WHERE l.newer_updated_at > l.UpdatedAt""",
    "customers_by_country": "SELECT Country, count(*) AS Customers FROM d_current GROUP BY Country",
})

SELECTS.update({
    "customer_history_incremental": "SELECT * FROM d_customer",
    "silver_csv_export": """SELECT OrderID, CustomerID, OrderDate, Channel, Status, TotalAmount, CreatedAt,
        UpdatedAt FROM s_orders""",
    "publish_gold_exports": """
      SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM d_customer
      UNION ALL SELECT 'dim_customer_current', count(*) FROM d_current
      UNION ALL SELECT 'dim_product', count(*) FROM d_product
      UNION ALL SELECT 'dim_date', count(*) FROM d_date
      UNION ALL SELECT 'fact_orders', count(*) FROM f_orders
      UNION ALL SELECT 'fact_payments', count(*) FROM s_payments
      UNION ALL SELECT 'fact_support_tickets', count(*) FROM f_tickets
      UNION ALL SELECT 'customer_segment_changes', count(*) FROM seg_changes""",
    "data_quality_report": """
      SELECT 'customers' AS dataset, 'valid_customer_id' AS rule, 'drop' AS action, count(*) AS rows_checked,
        count(*) FILTER (WHERE CustomerID IS NULL) AS violations FROM raw_customers
      UNION ALL SELECT 'customers', 'valid_email_format', 'warn', count(*),
        count(*) FILTER (WHERE NOT coalesce(e IS NULL OR e LIKE '%@%.%', false))
        FROM (SELECT nullif(lower(trim(Email)), '') AS e FROM raw_customers)
      UNION ALL SELECT 'products', 'valid_product_id', 'drop', count(*), 0 FROM s_products
      UNION ALL SELECT 'products', 'non_negative_price', 'warn', count(*),
        count(*) FILTER (WHERE NOT coalesce(UnitPrice IS NULL OR UnitPrice >= 0, false)) FROM s_products
      UNION ALL SELECT 'orders', 'valid_order_id', 'drop', count(*), 0 FROM s_orders
      UNION ALL SELECT 'orders', 'valid_customer_reference', 'warn', count(*),
        count(*) FILTER (WHERE CustomerID IS NULL) FROM s_orders
      UNION ALL SELECT 'orders', 'non_negative_total', 'warn', count(*),
        count(*) FILTER (WHERE NOT coalesce(TotalAmount IS NULL OR TotalAmount >= 0, false)) FROM s_orders
      UNION ALL SELECT 'order_items', 'valid_order_item_id', 'drop', count(*), 0 FROM i_checked
      UNION ALL SELECT 'order_items', 'valid_quantity', 'drop', count(*),
        count(*) FILTER (WHERE NOT coalesce(Quantity > 0, false)) FROM i_checked
      UNION ALL SELECT 'order_items', 'valid_unit_price', 'warn', count(*),
        count(*) FILTER (WHERE NOT coalesce(UnitPrice IS NULL OR UnitPrice > 0, false)) FROM i_checked
      UNION ALL SELECT 'payments', 'valid_payment_id', 'drop', count(*), 0 FROM s_payments
      UNION ALL SELECT 'payments', 'valid_amount', 'warn', count(*),
        count(*) FILTER (WHERE NOT coalesce(Amount IS NULL OR Amount >= 0, false)) FROM s_payments
      UNION ALL SELECT 'support_tickets', 'valid_ticket_id', 'drop', count(*), 0 FROM s_tickets""",
    "orphan_quarantine": """
      SELECT 'orders' AS entity, OrderID AS record_id, CustomerID AS parent_id, 'missing_customer' AS reason
        FROM o_ranked WHERE rn = 1 AND (CustomerID IS NULL OR CustomerID NOT IN
          (SELECT CustomerID FROM raw_customers WHERE CustomerID IS NOT NULL))
      UNION ALL SELECT 'order_items', OrderItemID, OrderID, 'missing_order' FROM i_ranked
        WHERE rn = 1 AND (OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM s_orders))
      UNION ALL SELECT 'order_items', OrderItemID, ProductID, 'missing_product' FROM i_ranked
        WHERE rn = 1 AND OrderID IN (SELECT OrderID FROM s_orders)
          AND (ProductID IS NULL OR ProductID NOT IN (SELECT ProductID FROM s_products))
      UNION ALL SELECT 'payments', PaymentID, OrderID, 'missing_order' FROM pay_ranked
        WHERE rn = 1 AND (OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM s_orders))
      UNION ALL SELECT 'support_tickets', TicketID, CustomerID, 'missing_customer' FROM t_ranked
        WHERE rn = 1 AND (CustomerID IS NULL OR CustomerID NOT IN
          (SELECT CustomerID FROM raw_customers WHERE CustomerID IS NOT NULL))""",
})

RESCUED = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, _rescued_data AS j FROM {t} WHERE _rescued_data IS NOT NULL"""
    for t in ["raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_payments",
              "raw_support_tickets"])

OTHER_SELECTS = {
    "landing_type_inference": r"""WITH l AS (
        SELECT DISTINCT ON (file_path, line_number) file_path, line_number, regexp_replace(line, '\r$', '') AS line,
          regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landing_csv_lines),
      h AS (SELECT file_path, regexp_extract(name, '^(.*?)_[0-9]', 1) AS entity, string_split(line, ',') AS cols
        FROM l WHERE line_number = 1 AND name LIKE '%.csv'),
      t AS (SELECT file_path, regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1) AS parts
        FROM l WHERE line_number > 1 AND line <> ''),
      c AS (SELECT file_path, entity, unnest(cols) AS column_name, unnest(generate_series(1, len(cols))) AS pos FROM h),
      q AS (SELECT c.entity, c.column_name, t.parts[c.pos] AS p FROM c LEFT JOIN t ON t.file_path = c.file_path),
      v AS (SELECT entity, column_name, nullif(CASE WHEN starts_with(p, '"')
          THEN replace(substr(p, 2, len(p) - 2), '""', '"') ELSE p END, '') AS v FROM q),
      k AS (SELECT entity, column_name, v IS NOT NULL AS f,
          regexp_full_match(v, '-?(0|[1-9][0-9]*)') AND try_cast(v AS BIGINT) IS NOT NULL AS i,
          regexp_full_match(v, '-?(0|[1-9][0-9]*)\.[0-9]+') AND len(translate(v, '-.', '')) <= 38 AS x,
          regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(v AS DATE) IS NOT NULL AS d,
          regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            AND try_cast(substr(v, 1, 19) AS TIMESTAMP) IS NOT NULL AS s FROM v),
      n AS (SELECT entity, column_name, count(*) FILTER (WHERE f) AS filled, count(*) FILTER (WHERE i) AS integers,
          count(*) FILTER (WHERE i OR x) AS decimals, count(*) FILTER (WHERE d) AS dates,
          count(*) FILTER (WHERE s) AS timestamps FROM k GROUP BY ALL)
      SELECT *, CASE filled WHEN 0 THEN 'STRING' WHEN integers THEN 'BIGINT' WHEN decimals THEN 'DECIMAL'
        WHEN dates THEN 'DATE' WHEN timestamps THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type FROM n""",
    "incremental_extract_since_watermark": """SELECT * FROM raw_orders
      WHERE UpdatedAt > TIMESTAMPTZ '2025-12-01 00:00:00+00'""",
    "enforce_layer_schema": "SELECT * FROM raw_orders",
    "rescued_values_report": f"""WITH r AS ({RESCUED}),
      v AS (SELECT table_name, j, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS obj FROM r),
      kv AS (SELECT table_name, k AS column_name, json_extract_string(j, '$."' || k || '"') AS value
             FROM (SELECT table_name, j, unnest(json_keys(j)) AS k FROM v WHERE obj) WHERE k <> '_file_path'
             UNION ALL SELECT table_name, '_unparsable', j FROM v WHERE NOT obj)
      SELECT table_name, column_name, count(*) AS rescued_rows, count(DISTINCT value) AS distinct_values,
        min(value) AS example FROM kv GROUP BY ALL""",
    "landing_schema_drift_report": r"""WITH h AS (
        SELECT file_path, arrived_at, regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^(.*?)_[0-9]', 1)
          AS entity, string_split(regexp_replace(line, '
$', ''), ',') AS cols
        FROM landing_csv_lines WHERE line_number = 1),
      c AS (SELECT entity, file_path, arrived_at, unnest(cols) AS column_name,
              unnest(generate_series(1, len(cols))) AS pos FROM h)
      SELECT c.entity, c.column_name, count(DISTINCT c.file_path) AS files_with, t.n AS files_total,
        min(c.arrived_at) AS first_seen, list_sort(list(DISTINCT CAST(c.pos AS INTEGER))) AS positions
      FROM c JOIN (SELECT entity, count(*) AS n FROM h GROUP BY entity) t ON c.entity = t.entity
      GROUP BY c.entity, c.column_name, t.n""",
}


# Click events: records parsed with DuckDB's JSON functions.
CLICKS = r"""
c_records AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts,
    any_value(payload) AS payload, count(*) AS copies
  FROM raw_clickstream GROUP BY kafka_topic, kafka_partition, kafka_offset),
c_valid AS (
  SELECT *, coalesce(json_valid(payload), false) AS valid FROM c_records),
c_flagged AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, kafka_ts, copies,
    CASE WHEN valid THEN payload END AS payload,
    coalesce(CASE WHEN valid THEN json_type(payload) = 'OBJECT' END, false) AS ok FROM c_valid),
c_parsed AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, kafka_ts,
    json_extract_string(payload, '$.event_id') AS event_id,
    json_extract_string(payload, '$.event_type') AS event_type,
    CASE WHEN regexp_matches(json_extract_string(payload, '$.customer_id'), '^-?[0-9]+$')
         THEN TRY_CAST(json_extract_string(payload, '$.customer_id') AS BIGINT) END AS customer_id,
    CASE WHEN regexp_matches(json_extract_string(payload, '$.product_id'), '^-?[0-9]+$')
         THEN TRY_CAST(json_extract_string(payload, '$.product_id') AS BIGINT) END AS product_id,
    json_extract_string(payload, '$.session_id') AS session_id,
    TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS event_ts,
    json_extract_string(payload, '$.channel') AS channel,
    json_extract_string(payload, '$.app_version') AS app_version
  FROM (SELECT * REPLACE (CASE WHEN ok THEN payload END AS payload) FROM c_flagged) WHERE ok),
c_first AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM c_parsed WHERE event_id IS NOT NULL),
c_silver AS (
  SELECT event_id,
    CASE WHEN regexp_replace(lower(event_type), '[^a-z]', '', 'g') = 'productview' THEN 'product_view'
         WHEN regexp_replace(lower(event_type), '[^a-z]', '', 'g') = 'addtocart' THEN 'add_to_cart'
         WHEN regexp_replace(lower(event_type), '[^a-z]', '', 'g') IN ('purchase', 'purchased') THEN 'purchase'
    END AS event_type,
    customer_id, product_id, session_id, event_ts, lower(trim(channel)) AS channel, app_version, kafka_ts
  FROM c_first WHERE rn = 1)
"""

CLICK_SELECTS = {
    "clickstream_silver_events": "SELECT * FROM c_silver WHERE event_type IS NOT NULL",
    "clickstream_delivery_report": """SELECT CAST(r.kafka_ts AS DATE) AS kafka_date, sum(r.copies) AS records,
        count(*) AS distinct_records, sum(r.copies) - count(*) AS replayed,
        count(*) FILTER (WHERE NOT r.ok) AS unparsable,
        count(*) FILTER (WHERE p.event_id IS NOT NULL AND EXISTS (SELECT 1 FROM c_parsed q
          WHERE q.event_id = p.event_id AND (q.kafka_ts, q.kafka_partition, q.kafka_offset)
            < (p.kafka_ts, p.kafka_partition, p.kafka_offset))) AS resent,
        count(*) FILTER (WHERE p.event_ts IS NOT NULL AND p.kafka_ts - p.event_ts > INTERVAL 10 MINUTE) AS late
      FROM c_flagged r LEFT JOIN c_parsed p ON r.kafka_topic = p.kafka_topic
        AND r.kafka_partition = p.kafka_partition AND r.kafka_offset = p.kafka_offset
      GROUP BY ALL""",
    "product_view_conversion": """SELECT product_id,
        count(*) FILTER (WHERE event_type = 'product_view') AS views,
        count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS view_sessions,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
        CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
          / nullif(count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view'), 0) AS conversion
      FROM c_silver WHERE event_type IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id""",
    "hourly_event_counts": """SELECT date_trunc('hour', event_ts) AS window_start,
        date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events,
        count(DISTINCT session_id) AS sessions, count(DISTINCT customer_id) AS customers
      FROM c_silver WHERE event_type IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL""",
    "clickstream_bronze": "SELECT * FROM c_parsed",
    "approx_top_viewed_products": """SELECT product_id, CAST(count(*) AS DOUBLE) AS views FROM c_silver
      WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY product_id
      ORDER BY views DESC, product_id LIMIT 20""",
    "session_summary": """SELECT session_id,
        arg_min(customer_id, (event_ts IS NULL, event_ts, event_id)) FILTER (WHERE customer_id IS NOT NULL)
          AS customer_id,
        arg_min(channel, (event_ts IS NULL, event_ts, event_id)) AS channel,
        min(event_ts) AS start_ts, max(event_ts) AS end_ts,
        (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds,
        count(*) AS events, count(*) FILTER (WHERE event_type = 'product_view') AS views,
        count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
        count(DISTINCT product_id) AS products
      FROM c_silver WHERE event_type IS NOT NULL AND session_id IS NOT NULL GROUP BY session_id""",
}


def reference_sql() -> dict[str, str]:
    """Dataset name -> complete DuckDB statement over the bronze views."""
    out = {}
    for name, select in SELECTS.items():
        if select.startswith("WITH "):  # the dataset's own CTEs follow the shared ones
            out[name] = f"WITH {SILVER},\n{select[len('WITH '):]}"
        else:
            out[name] = f"WITH {SILVER}\n{select}"
    for name, select in CLICK_SELECTS.items():
        out[name] = f"WITH {CLICKS}\n{select}"
    out.update(OTHER_SELECTS)
    return out
