"""DuckDB statements of what the table jobs return, used as independent checks.

Each statement runs over the same Parquet tables registered as views under
their own names (departments, employees, salaries, roster_lookups, ...).
They restate each job's result in plain SQL so that tests can compare the
Spark plan with a second engine, as bags of rows.
"""

NULL_REQUIRED_VALUES_SQL = """with nn as (
  select 'departments' t, 'department_id' c, cast(department_id as varchar) k from departments where department_id is null
  union all select 'departments', 'department_name', cast(department_id as varchar) from departments where department_name is null
  union all select 'employees', 'employee_id', cast(employee_id as varchar) from employees where employee_id is null
  union all select 'employees', 'first_name', cast(employee_id as varchar) from employees where first_name is null
  union all select 'employees', 'last_name', cast(employee_id as varchar) from employees where last_name is null
  union all select 'salaries', 'employee_id', cast(employee_id as varchar) from salaries where employee_id is null
  union all select 'salaries', 'salary', cast(employee_id as varchar) from salaries where salary is null
)
select t as table_name, 'not_null' as rule, c as column_name, k as key, count(*) as n_rows from nn group by all
"""

OVERLONG_NAMES_SQL = """with l as (
  select 'departments' t, 'department_name' c, cast(department_id as varchar) k from departments where length(rtrim(department_name, ' ')) > 255
  union all select 'employees', 'first_name', cast(employee_id as varchar) from employees where length(rtrim(first_name, ' ')) > 100
  union all select 'employees', 'last_name', cast(employee_id as varchar) from employees where length(rtrim(last_name, ' ')) > 100
)
select t as table_name, 'length' as rule, c as column_name, k as key, count(*) as n_rows from l group by all
"""

UNFIT_SALARIES_SQL = """select 'salaries' as table_name, 'numeric' as rule, 'salary' as column_name, cast(employee_id as varchar) as key, count(*) as n_rows
from salaries where salary is not null and abs(round(salary, 2)) >= 100000000 group by all
"""

NULL_OR_REPEATED_KEYS_SQL = """select 'departments' as table_name, 'primary_key' as rule, 'department_id' as column_name, cast(department_id as varchar) as key, count(*) as n_rows
from departments group by department_id having department_id is null or count(*) > 1
union all
select 'employees', 'primary_key', 'employee_id', cast(employee_id as varchar), count(*) from employees group by employee_id having employee_id is null or count(*) > 1
union all
select 'salaries', 'primary_key', 'employee_id', cast(employee_id as varchar), count(*) from salaries group by employee_id having employee_id is null or count(*) > 1
"""

SHARED_DEPARTMENT_NAMES_SQL = """select 'departments' as table_name, 'unique' as rule, 'department_name' as column_name, department_name as key, count(*) as n_rows
from departments where department_name is not null group by department_name having count(*) > 1
"""

MISSING_REFERENCES_SQL = """select 'employees' as table_name, 'foreign_key' as rule, 'department_id' as column_name, cast(department_id as varchar) as key, count(*) as n_rows
from employees e where department_id is not null and not exists (select 1 from departments d where d.department_id = e.department_id) group by department_id
union all
select 'salaries', 'foreign_key', 'employee_id', cast(employee_id as varchar), count(*)
from salaries s where employee_id is not null and not exists (select 1 from employees e where e.employee_id = s.employee_id) group by employee_id
"""

SALARY_RANGE_BY_DEPARTMENT_SQL = """select d.department_name, min(s.salary) as min_salary, max(s.salary) as max_salary
from salaries s join employees e on s.employee_id = e.employee_id join departments d on e.department_id = d.department_id
group by d.department_name
"""

TABLE_SCAN_SQL = """
select employee_id, first_name, last_name, department_id, batch_id from employees
"""

VALUES_SOURCE_SQL = """
select v.employee_id, cast(round(v.salary, 2) as decimal(10,2)) as salary
from (values (1::bigint, 75000::decimal(20,3)), (2, 68000.5), (3, null), (999999999, 1.005), (1, 75000)) v(employee_id, salary)
where v.employee_id in (select employee_id from employees)
"""

PROJECT_SQL = """
select first_name as given, last_name as family from employees
"""

FILTER_EQUALS_SQL = """
select department_id, department_name, batch_id from departments where department_name = 'Store Floor'
"""

FILTER_BY_LOOKUP_SQL = """
select * from employees where department_id = (select department_id from departments where department_name = 'Valley Warehouse')
"""

EXISTS_WHERE_SQL = """
select count(*) > 0 as found from employees where department_id = 7
"""

INNER_JOIN_SQL = """
select e.employee_id, e.first_name, e.last_name, e.department_id, d.department_name
from employees e join departments d on e.department_id = d.department_id
"""

JOIN_CHAIN_SQL = """
select s.employee_id, s.salary, e.department_id, d.department_name
from salaries s join employees e on s.employee_id = e.employee_id join departments d on e.department_id = d.department_id
"""

COUNT_ROWS_SQL = """
select count(*) as n_rows from employees where department_id = 7
"""

GROUP_MIN_MAX_SQL = """
select batch_id, min(salary) as min_salary, max(salary) as max_salary from salaries group by batch_id
"""

TOTAL_EMPLOYEES_SQL = """
select count(*) as total_employees from employees
"""

EMPLOYEES_IN_DEPARTMENT_SQL = """
select first_name, last_name from employees
where department_id = (select department_id from departments where department_name = 'Store Floor')
"""

DEPARTMENT_HEADCOUNT_SQL = """
select e.department_id, d.department_name, count(*) as n_employees, count(distinct e.employee_id) as n_distinct_ids
from employees e left join departments d on e.department_id = d.department_id
group by e.department_id, d.department_name
"""

UNPAID_EMPLOYEES_SQL = """
select employee_id, first_name, last_name, department_id from employees e
where employee_id is null or not exists (select 1 from salaries s where s.employee_id = e.employee_id)
"""

ORPHAN_SALARIES_SQL = """
select employee_id, count(*) as n_rows, min(batch_id) as first_batch_id from salaries s
where employee_id is not null and not exists (select 1 from employees e where e.employee_id = s.employee_id)
group by employee_id
"""

DUPLICATE_PEOPLE_SQL = """
select first_name, last_name, department_id, count(distinct employee_id) as n_ids, count(*) as n_rows,
       min(employee_id) as min_employee_id, max(employee_id) as max_employee_id
from employees group by first_name, last_name, department_id having count(distinct employee_id) >= 2
"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = """
select employee_id, first_name, last_name, department_id, case when department_id is null then 'none' else 'missing' end as reason
from employees e where department_id is null or not exists (select 1 from departments d where d.department_id = e.department_id)
"""

ROSTER_LOOKUP_BATCH_SQL = """
with m as (
  select l.lookup_id, count(d.department_id) as n, min(d.department_id) as dept
  from roster_lookups l left join departments d on d.department_name = l.department_name group by l.lookup_id
), r as (
  select lookup_id, case when n = 0 then 'unknown' when n > 1 then 'ambiguous' else 'ok' end as status,
         case when n = 1 then dept end as dept from m
)
select r.lookup_id, case when r.status = 'ok' and e.employee_id is null then 'empty' else r.status end as status,
       e.employee_id, e.first_name, e.last_name
from r left join employees e on e.department_id = r.dept
"""

DEPARTMENT_DELETE_IMPACT_SQL = """
with gone as (select distinct department_id from departments where department_id % 5 = 0),
emp as (select e.* replace (case when e.department_id in (select department_id from gone) then null else e.department_id end as department_id) from employees e),
dep as (select * from departments where not coalesce(department_id % 5 = 0, false)),
rep as (select d.department_name from salaries s join emp e on s.employee_id = e.employee_id join dep d on e.department_id = d.department_id group by d.department_name)
select (select count(*) from dep) as n_departments_left, (select count(*) from emp) as n_employees,
       (select count(*) from emp where department_id is null) as n_unassigned, (select count(*) from salaries) as n_salaries,
       (select count(*) from rep) as n_report_groups
"""

DEPARTMENT_SALARY_STATS_SQL = """
select d.department_name, count(s.salary) as n_salaries, sum(s.salary) as total_salary,
       cast(sum(s.salary) as double) / count(s.salary) as avg_salary, min(s.salary) as min_salary, max(s.salary) as max_salary
from salaries s join employees e on s.employee_id = e.employee_id join departments d on e.department_id = d.department_id
group by d.department_name
"""

SALARY_HISTORY_SQL = """
select employee_id, count(*) as n_rows, count(distinct salary) as n_amounts, min(batch_id) as first_batch_id,
       max(batch_id) as last_batch_id, array_to_string(list_sort(list(distinct batch_id) filter (batch_id is not null)), ',') as batch_ids,
       min(salary) as min_salary, max(salary) as max_salary
from salaries where employee_id is not null group by employee_id having count(*) > 1
"""

VALIDATE_TABLES_SQL = " union all ".join(
    f"({q})"
    for q in (
        NULL_REQUIRED_VALUES_SQL, OVERLONG_NAMES_SQL, UNFIT_SALARIES_SQL,
        NULL_OR_REPEATED_KEYS_SQL, SHARED_DEPARTMENT_NAMES_SQL, MISSING_REFERENCES_SQL,
    )
)

CONFORM_SCHEMA_SQL = """
select employee_id,
       case when abs(round(salary, 2)) < 100000000 then cast(round(salary, 2) as decimal(10,2)) end as salary,
       case when salary is null then null else abs(round(salary, 2)) < 100000000 end as fits, batch_id
from salaries
"""

DELETE_SET_NULL_SQL = """
select employee_id, first_name, last_name,
       case when department_id in (select department_id from departments where department_id % 5 = 0) then null else department_id end as department_id,
       batch_id
from employees
"""

ASSIGN_SERIAL_SQL = """
select 1000 + row_number() over (order by batch_id asc nulls first, employee_id asc nulls first, first_name asc nulls first,
                                  last_name asc nulls first, department_id asc nulls first) as new_id,
       employee_id, first_name, last_name, department_id, batch_id
from employees
"""

DELETE_CASCADE_SQL = """
select * from salaries s
where employee_id is null or employee_id not in (select employee_id from employees where department_id = 7 and employee_id is not null)
"""

LATE_REQUESTS_PER_DAY_SQL = """
with seen as (
    select received_at, max(received_at) over (order by arrived_at, arrival_id rows between unbounded preceding and 1 preceding) as latest
    from request_arrivals
), late as (
    select cast(received_at as date) as day, case when latest > received_at then date_diff('microsecond', received_at, latest) end as late_us
    from seen
)
select day, count(*), count(late_us), count(late_us) / count(*), quantile_disc(late_us, 0.5), quantile_disc(late_us, 0.99), max(late_us)
from late group by day
"""

ORACLES: dict[str, str] = {
    "late_request_share": LATE_REQUESTS_PER_DAY_SQL,
    "table_scan": TABLE_SCAN_SQL,
    "values_source": VALUES_SOURCE_SQL,
    "project": PROJECT_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "filter_by_lookup": FILTER_BY_LOOKUP_SQL,
    "exists_where": EXISTS_WHERE_SQL,
    "inner_join": INNER_JOIN_SQL,
    "join_chain": JOIN_CHAIN_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "group_min_max": GROUP_MIN_MAX_SQL,
    "total_employees": TOTAL_EMPLOYEES_SQL,
    "salary_range_by_department": SALARY_RANGE_BY_DEPARTMENT_SQL,
    "employees_in_department": EMPLOYEES_IN_DEPARTMENT_SQL,
    "department_headcount": DEPARTMENT_HEADCOUNT_SQL,
    "unpaid_employees": UNPAID_EMPLOYEES_SQL,
    "orphan_salaries": ORPHAN_SALARIES_SQL,
    "duplicate_people": DUPLICATE_PEOPLE_SQL,
    "employees_without_department": EMPLOYEES_WITHOUT_DEPARTMENT_SQL,
    "roster_lookup_batch": ROSTER_LOOKUP_BATCH_SQL,
    "department_delete_impact": DEPARTMENT_DELETE_IMPACT_SQL,
    "department_salary_stats": DEPARTMENT_SALARY_STATS_SQL,
    "salary_history": SALARY_HISTORY_SQL,
    "check_not_null": NULL_REQUIRED_VALUES_SQL,
    "check_length": OVERLONG_NAMES_SQL,
    "check_numeric": UNFIT_SALARIES_SQL,
    "check_primary_key": NULL_OR_REPEATED_KEYS_SQL,
    "check_unique": SHARED_DEPARTMENT_NAMES_SQL,
    "check_foreign_key": MISSING_REFERENCES_SQL,
    "validate_tables": VALIDATE_TABLES_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "delete_set_null": DELETE_SET_NULL_SQL,
    "assign_serial": ASSIGN_SERIAL_SQL,
    "delete_cascade": DELETE_CASCADE_SQL,
}
