from leadflow.llm.cli import main

main()
