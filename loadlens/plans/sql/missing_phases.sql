SELECT run_id, sequence, repetition, phase_no, job_id,
    ['not_launched', 'not_finished', 'no_logs'][coalesce(passed, 0) + 1] AS reason
FROM expand_plan
LEFT JOIN (
    SELECT DISTINCT ON (run_id, sequence, repetition, phase_no) *,
        if(finished_at IS NULL, 1, if(job_id IN (SELECT job_id FROM pod_logs), 3, 2)) AS passed
    FROM client_jobs
    JOIN job_completion USING (job_id)
    ORDER BY passed DESC, created_at DESC, job_id DESC
) USING (run_id, sequence, repetition, phase_no)
WHERE reason IS NOT NULL
