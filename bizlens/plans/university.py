"""University queries over departments, students and course enrolments.

A ``courses`` row is one enrolment of one student. No query removes
duplicates. Rows are per student id, so namesakes stay apart. Text
parameters compare ignoring letter case.

``*_SQL`` constants state the queries in DuckDB SQL over views
``departments``, ``students`` and ``courses``.
"""

from __future__ import annotations
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.text import equals_ignore_case, like_ignore_case
from bizlens.operators.quality import (
    count_rows,
    foreign_key_violations,
    key_violation_count,
    rule_table,
)
from bizlens.operators.stats import mean_of
from bizlens.session import REPORT_PARALLELISM, work_dir
from bizlens.sources.files import store_reports
from bizlens.sources.tables import SCHEMAS, read_table

# Default arguments of the parameterised queries.
DEFAULT_COURSE = "Artificial Intelligence"
DEFAULT_STUDENT = "Alice Johnson"
DEFAULT_DEPARTMENT = "Computer Science"
DEFAULT_PATTERN = "%Data%"
# Longest text a name column may hold, in characters.
MAX_NAME = 100


def student_departments(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Each student with a known department and that department's name."""
    return students.join(departments, "department_id").select(
        "student_id", "name", "age", "department_name"
    ).orderBy("student_id")


STUDENT_DEPARTMENTS_SQL = """
SELECT s.student_id, s.name, s.age, d.department_name FROM students s JOIN departments d USING (department_id)
"""


def students_in_course(students: DataFrame, courses: DataFrame, course: str = DEFAULT_COURSE) -> DataFrame:
    """The students of every enrolment in ``course`` (case ignored, padding kept)."""
    return (
        courses.filter(equals_ignore_case("course_name", course))
        .join(students, "student_id")
        .select("course_id", "student_id", "name")
        .orderBy("course_id")
    )


STUDENTS_IN_COURSE_SQL = f"""
SELECT c.course_id, s.student_id, s.name FROM courses c JOIN students s USING (student_id)
WHERE lower(c.course_name) = lower('{DEFAULT_COURSE}')
"""


def _sizes(students: DataFrame, departments: DataFrame) -> DataFrame:
    names = departments.select("department_id", "department_name").distinct()
    members = students.select("department_id", "student_id").filter(F.col("department_id").isNotNull())
    return names.join(members, "department_id", "left").groupBy("department_name").agg(
        F.count("student_id").alias("student_count")
    )


def department_sizes(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Students per department name, departments without students included (0)."""
    return _sizes(students, departments).orderBy(F.col("student_count").desc(), "department_name")


DEPARTMENT_SIZES_SQL = """
SELECT d.department_name, count(s.student_id) AS student_count
FROM (SELECT DISTINCT department_id, department_name FROM departments) d
LEFT JOIN students s ON s.department_id = d.department_id GROUP BY 1
"""


def courses_of_student(students: DataFrame, courses: DataFrame, name: str = DEFAULT_STUDENT) -> DataFrame:
    """Every enrolment of the students with this whole name (case ignored)."""
    named = students.filter(equals_ignore_case("name", name)).select("student_id")
    return courses.join(named, "student_id").select("course_id", "student_id", "course_name").orderBy("course_id")


COURSES_OF_STUDENT_SQL = f"""
SELECT c.course_id, c.student_id, c.course_name FROM courses c JOIN students s USING (student_id)
WHERE lower(s.name) = lower('{DEFAULT_STUDENT}')
"""


def _enrolment_counts(courses: DataFrame) -> DataFrame:
    return courses.filter(F.col("student_id").isNotNull()).groupBy("student_id").agg(F.count("*").alias("_n"))


def multi_course_students(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Students with more than one enrolment and their count."""
    return (
        students.join(_enrolment_counts(courses), "student_id")
        .filter(F.col("_n") > 1)
        .select("student_id", "name", F.col("_n").alias("course_count"))
        .orderBy("student_id")
    )


MULTI_COURSE_STUDENTS_SQL = """
SELECT s.student_id, s.name, count(*) AS course_count FROM students s JOIN courses c USING (student_id)
GROUP BY s.student_id, s.name HAVING count(*) > 1
"""


def average_age(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Mean student age per department name; empty departments are absent."""
    return (
        students.join(departments, "department_id")
        .groupBy("department_name")
        .agg(mean_of("age").alias("avg_age"))
        .orderBy("department_name")
    )


AVERAGE_AGE_SQL = """
SELECT d.department_name, CAST(sum(s.age) AS DOUBLE) / count(s.age) AS avg_age
FROM students s JOIN departments d USING (department_id) GROUP BY 1
"""


def largest_department(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Name of the department with most students (ties by name); none without students."""
    return (
        _sizes(students, departments)
        .filter(F.col("student_count") > 0)
        .orderBy(F.col("student_count").desc(), "department_name")
        .limit(1)
        .select("department_name")
    )


LARGEST_DEPARTMENT_SQL = """
SELECT department_name FROM (
  SELECT d.department_name, count(s.student_id) AS n
  FROM (SELECT DISTINCT department_id, department_name FROM departments) d
  LEFT JOIN students s ON s.department_id = d.department_id GROUP BY 1
) WHERE n > 0 ORDER BY n DESC, department_name LIMIT 1
"""


def unenrolled_students(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Students with no enrolment (an anti-join; null enrolments are ignored)."""
    enrolled = courses.select("student_id").filter(F.col("student_id").isNotNull())
    return students.join(enrolled, "student_id", "left_anti").select("student_id", "name").orderBy("student_id")


UNENROLLED_STUDENTS_SQL = """
SELECT student_id, name FROM students s
WHERE NOT EXISTS (SELECT 1 FROM courses c WHERE c.student_id = s.student_id)
"""


def course_counts(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrolments per student, 0 included."""
    return (
        students.join(_enrolment_counts(courses), "student_id", "left")
        .select("student_id", "name", F.coalesce("_n", F.lit(0)).cast("long").alias("total_courses"))
        .orderBy("student_id")
    )


COURSE_COUNTS_SQL = """
SELECT s.student_id, s.name, count(c.course_id) AS total_courses
FROM students s LEFT JOIN courses c USING (student_id) GROUP BY s.student_id, s.name
"""


def department_course_search(students: DataFrame, departments: DataFrame, courses: DataFrame,
                             department: str = DEFAULT_DEPARTMENT, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Students of ``department`` once per enrolment in a course matching ``pattern``."""
    dept = departments.filter(equals_ignore_case("department_name", department)).select("department_id").distinct()
    members = students.join(dept, "department_id").select("student_id", "name")
    matching = courses.filter(like_ignore_case("course_name", pattern)).select("course_id", "student_id")
    return matching.join(members, "student_id").select("course_id", "student_id", "name").orderBy("course_id")


DEPARTMENT_COURSE_SEARCH_SQL = f"""
SELECT c.course_id, s.student_id, s.name FROM courses c JOIN students s USING (student_id)
WHERE c.course_name ILIKE '{DEFAULT_PATTERN}'
  AND s.department_id IN (SELECT department_id FROM departments WHERE lower(department_name) = lower('{DEFAULT_DEPARTMENT}'))
"""


def integrity(students: DataFrame, departments: DataFrame, courses: DataFrame) -> DataFrame:
    """Violations of the university schema: keys, not-null and length rules, two references."""
    spark = students.sparkSession

    def text_rule(df: DataFrame, col: str) -> DataFrame:
        bad = F.col(col).isNull() | (F.char_length(col) > MAX_NAME)
        return df.agg(F.count_if(bad).cast("long").alias("violations"))

    rules = {
        "departments_pk": ("departments", key_violation_count(departments, ["department_id"])),
        "students_pk": ("students", key_violation_count(students, ["student_id"])),
        "courses_pk": ("courses", key_violation_count(courses, ["course_id"])),
        "department_name_rule": ("departments", text_rule(departments, "department_name")),
        "student_name_rule": ("students", text_rule(students, "name")),
        "course_name_rule": ("courses", text_rule(courses, "course_name")),
        "student_age_not_null": ("students", students.agg(F.count_if(F.col("age").isNull()).alias("violations"))),
        "student_department_fk": ("students", count_rows(foreign_key_violations(students, departments, "department_id"))),
        "course_student_fk": ("courses", count_rows(foreign_key_violations(courses, students, "student_id"))),
    }
    return rule_table(spark, rules)


INTEGRITY_SQL = f"""
SELECT 'departments_pk' AS rule, 'departments' AS table_name,
  (SELECT count(*) FROM departments WHERE department_id IS NULL) +
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1)), 0) AS violations
UNION ALL SELECT 'students_pk', 'students',
  (SELECT count(*) FROM students WHERE student_id IS NULL) +
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1)), 0)
UNION ALL SELECT 'courses_pk', 'courses',
  (SELECT count(*) FROM courses WHERE course_id IS NULL) +
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM courses WHERE course_id IS NOT NULL GROUP BY course_id HAVING count(*) > 1)), 0)
UNION ALL SELECT 'department_name_rule', 'departments', count(*) FILTER (WHERE department_name IS NULL OR length(department_name) > {MAX_NAME}) FROM departments
UNION ALL SELECT 'student_name_rule', 'students', count(*) FILTER (WHERE name IS NULL OR length(name) > {MAX_NAME}) FROM students
UNION ALL SELECT 'course_name_rule', 'courses', count(*) FILTER (WHERE course_name IS NULL OR length(course_name) > {MAX_NAME}) FROM courses
UNION ALL SELECT 'student_age_not_null', 'students', count(*) FILTER (WHERE age IS NULL) FROM students
UNION ALL SELECT 'student_department_fk', 'students', count(*) FROM students s
  WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = s.department_id)
UNION ALL SELECT 'course_student_fk', 'courses', count(*) FROM courses c
  WHERE student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = c.student_id)
"""


def university_report(students: DataFrame, departments: DataFrame, courses: DataFrame,
                      name: str = DEFAULT_STUDENT, database: str = "university", parallelism: int = REPORT_PARALLELISM,
                      out_dir: str | None = None) -> DataFrame:
    """Create keyed department, student and course tables, load them, check them, run the ten queries.

    Violations are reported and never stop the queries. Every answer is kept as a table below
    ``out_dir``, a new folder of the shared work folder unless given. Returns (report, rows).
    """
    from bizlens.sources.catalog import append_rows, create_table

    spark = students.sparkSession
    stored = {}
    for tname, df in (("departments", departments), ("students", students), ("courses", courses)):
        full = create_table(spark, database, tname, SCHEMAS[tname])
        append_rows(spark, full, df, replace=True)
        stored[tname] = spark.table(full)
    s, d, c = stored["students"], stored["departments"], stored["courses"]
    reports = {
        "university_integrity": integrity(s, d, c),
        "uni_student_departments": student_departments(s, d),
        "uni_students_in_course": students_in_course(s, c),
        "uni_department_sizes": department_sizes(s, d),
        "uni_courses_of_student": courses_of_student(s, c, name),
        "uni_multi_course_students": multi_course_students(s, c),
        "uni_average_age": average_age(s, d),
        "uni_largest_department": largest_department(s, d),
        "uni_unenrolled_students": unenrolled_students(s, c),
        "uni_course_counts": course_counts(s, c),
        "uni_department_course_search": department_course_search(s, d, c),
    }
    return store_reports(spark, {k: (lambda v=v: v) for k, v in reports.items()},
                         out_dir or work_dir(spark, f"university_report-{uuid4().hex}"), parallelism)


# --------------------------------------------------------------------------- jobs over a table folder


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def uni_student_departments(spark, tables_dir):
    return student_departments(*_t(spark, tables_dir, "students", "departments"))


def uni_students_in_course(spark, tables_dir):
    return students_in_course(*_t(spark, tables_dir, "students", "courses"))


def uni_department_sizes(spark, tables_dir):
    return department_sizes(*_t(spark, tables_dir, "students", "departments"))


def uni_courses_of_student(spark, tables_dir):
    return courses_of_student(*_t(spark, tables_dir, "students", "courses"))


def uni_multi_course_students(spark, tables_dir):
    return multi_course_students(*_t(spark, tables_dir, "students", "courses"))


def uni_average_age(spark, tables_dir):
    return average_age(*_t(spark, tables_dir, "students", "departments"))


def uni_largest_department(spark, tables_dir):
    return largest_department(*_t(spark, tables_dir, "students", "departments"))


def uni_unenrolled_students(spark, tables_dir):
    return unenrolled_students(*_t(spark, tables_dir, "students", "courses"))


def uni_course_counts(spark, tables_dir):
    return course_counts(*_t(spark, tables_dir, "students", "courses"))


def uni_department_course_search(spark, tables_dir):
    return department_course_search(*_t(spark, tables_dir, "students", "departments", "courses"))


def uni_integrity(spark, tables_dir):
    return integrity(*_t(spark, tables_dir, "students", "departments", "courses"))


def uni_university_report(spark, tables_dir):
    return university_report(*_t(spark, tables_dir, "students", "departments", "courses"))
