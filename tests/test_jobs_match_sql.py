from tests.support import STATEMENTS, assert_matches_sql, parametrize_jobs


@parametrize_jobs(*STATEMENTS)
def test_job_output_matches_reference_sql(run, job, data_dir):
    assert_matches_sql(run, job, data_dir)
